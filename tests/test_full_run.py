"""End-to-end tests on a small synthetic shop network, with expected reports computed by hand."""

import os
import re
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import day, sort_rows, collect_sorted_rows
from tillbook import cli, jobs
from tillbook.errors import MalformedInputError, DuplicateShopIdError
from tillbook.sinks import labels

REGISTRY = """\
id,name,company,format,sales area,total area,tills,joined,left,staff,apprentices,software,standard
1,A,Śląsk,Market,120,180,2,2019-03-01,,6,0,SW1,full
2,B,Śląsk,Mini,60,80,1,2019-07-15,2023-05-31,3,0,SW1,basic
3,C,Śląsk,Market,150,210,3,2021-01-10,,8,1,SW2,full
4,D,Północ,Super,400,520,5,2020-02-29,2024-01-15,20,2,SW2,full
5,E,Północ,,70,90,1,2022-06-01,,3,0,SW1,basic
6,F,,Mini,50,70,1,2022-06-01,,2,0,SW1,basic
7,G,Śląsk,Mini,55,75,1,,,2,0,SW3,basic
8,H,Śląsk,Mini,,,,2030-01-01,,,,,
"""
SALES_HEADER = ",Shop_ID,Kod,Ilosc,StawkaVAT,shop_zn,shop_sb,shop_sn,data"
SALES = """\
0,1,0000000000017,2,23,3.00,6.15,5.00,2024-01-02
1,1,0000000000017,1,23,3.00,7.38,6.00,2024-01-04
2,1,5900000000022,0.125,5,4.00,8.40,8.00,2024-01-02
3,1,5900000000039,100,25,60.00,100.00,80.00,2024-01-05
4,3,5900000000039,1,25,6000.00,9999.99,7999.99,2024-01-02
5,3,5900000000022,0,5,4.00,8.40,8.00,2024-01-04
6,3,0000000000017,-1,23,3.00,6.15,5.00,2024-01-04
7,4,5900000000022,1,5,4.00,,8.00,2024-01-02
8,5,5900000000022,1,5,4.00,8.40,8.00,2024-01-04
9,99,5900000000022,1,5,4.00,8.40,8.00,2024-01-02
"""
PROMOTIONS = """\
type,name,from,to,company,barcode,price,status
leaflet,PR1,2024-01-01,2024-01-03,Śląsk,17,6.15,listed
leaflet,PR2,2024-01-01,2024-01-31,Śląsk,5900000000039,99.00,
poster,PR3,2024-01-01,2024-01-31,Północ,5900000000022,7.99,listed
"""


def write_source(folder: Path, registry: str = REGISTRY, sales: str = SALES) -> str:
    file_contents = {
        "shop_list/shops.csv": registry,
        "shop_promotion/january.csv": PROMOTIONS,
    }
    for line in sales.splitlines():
        name = f"shop_sale/{line.split(',')[1]}.csv"
        file_contents[name] = f"{file_contents.get(name, SALES_HEADER)}\n{line}"
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def list_parquet_files(folder: Path) -> list[Path]:
    return sorted(filter(Path.is_file, folder.rglob("*.parquet")))


def read_written_rows(folder: Path) -> list[tuple]:
    """Read all Parquet files under a folder in path order, preserving the row order within each file."""
    part_files = list_parquet_files(folder)
    return [
        tuple(row.values())
        for path in part_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("run")
    jobs.run_reports(
        spark, write_source(folder / "source [1]"), folder / "new" / "output [1]"
    )
    return folder / "new" / "output [1]"


def test_network_reports(output):
    assert sorted(
        row[0] for row in read_written_rows(output / "companies/registry")
    ) == [1, 2, 3, 4, 8]
    assert [
        row[0] for row in read_written_rows(output / "headquarters/active_shops")
    ] == [1, 3, 8]
    assert read_written_rows(output / "headquarters/active_counts") == [
        ("Północ", 0, 1),
        ("Śląsk", 3, 2),
    ]
    assert read_written_rows(output / "headquarters/expansion") == [
        ("Północ", 2020, 1, 0),
        ("Północ", 2024, 0, 1),
        ("Śląsk", 2019, 2, 0),
        ("Śląsk", 2021, 1, 0),
        ("Śląsk", 2023, 0, 1),
        ("Śląsk", 2030, 1, 0),
    ]
    assert read_written_rows(output / "headquarters/format_mix") == [
        ("Północ", "Market", 0, None, None, 1),
        ("Północ", "Mini", 0, None, None, 2),
        ("Północ", "Super", 0, None, None, 3),
        ("Śląsk", "Market", 2, 66.7, "66.7%\n2", 1),
        ("Śląsk", "Mini", 1, 33.3, "33.3%\n1", 2),
        ("Śląsk", "Super", 0, 0.0, "0.0%\n0", 3),
    ]


def test_sales_lines(output):
    assert sort_rows(
        (*row[:2], row[3], *row[9:])
        for row in read_written_rows(output / "shops/sales_lines")
    ) == [
        (None, 99, 1.0, 4.0, 8.0, 8.4, 52.38, "valid"),
        ("Północ", 4, 1.0, 4.0, 8.0, None, None, "valid"),
        ("Północ", 5, 1.0, 4.0, 8.0, 8.4, 52.38, "valid"),
        ("Śląsk", 1, 0.12, 0.5, 1.0, 1.05, 52.38, "valid"),
        ("Śląsk", 1, 1.0, 3.0, 6.0, 7.38, 59.35, "valid"),
        ("Śląsk", 1, 2.0, 6.0, 10.0, 12.3, 51.22, "valid"),
        ("Śląsk", 1, 100.0, 6000.0, 8000.0, 10000.0, 40.0, "anomaly"),
        ("Śląsk", 3, -1.0, -3.0, -5.0, -6.15, 51.22, "valid"),
        ("Śląsk", 3, 0.0, 0.0, 0.0, 0.0, None, "valid"),
        ("Śląsk", 3, 1.0, 6000.0, 7999.99, 9999.99, 40.0, "valid"),
    ]


def test_sales_lines_are_partitioned_by_shop_without_empty_anomaly_partitions(output):
    partitions = (
        path.parts[-3:] for path in (output / "shops/sales_lines").glob("*/*/*")
    )
    assert sorted(
        (company.partition("-")[0], *rest) for company, *rest in partitions
    ) == [
        ("for_company=Polnoc", "for_shop=4", "section=valid"),
        ("for_company=Polnoc", "for_shop=5", "section=valid"),
        ("for_company=Slask", "for_shop=1", "section=anomaly"),
        ("for_company=Slask", "for_shop=1", "section=valid"),
        ("for_company=Slask", "for_shop=3", "section=valid"),
        ("for_company=unassigned", "for_shop=99", "section=valid"),
    ]


def test_turnover(output):
    assert read_written_rows(output / "headquarters/turnover") == [
        ("Północ", 4, day(2), 4.0, 0.0, 8.0),
        ("Północ", 5, day(4), 4.0, 8.4, 8.0),
        ("Śląsk", 1, day(2), 6.5, 13.35, 11.0),
        ("Śląsk", 1, day(4), 3.0, 7.38, 6.0),
        ("Śląsk", 3, day(2), 6000.0, 9999.99, 7999.99),
        ("Śląsk", 3, day(4), -3.0, -6.15, -5.0),
    ]


@pytest.mark.parametrize("report", ["registry", "expansion", "format_mix", "turnover"])
def test_company_reports_match_headquarters_reports(output, report):
    assert read_written_rows(output / "companies" / report) == read_written_rows(
        output / "headquarters" / report
    )


def test_completeness_matrix(output):
    folder = output / "headquarters/completeness_by_date"
    assert pq.read_schema(next(folder.glob("*.parquet"))).names == [
        "company",
        "shop_id",
        "2024-01-02",
        "2024-01-04",
    ]
    assert read_written_rows(folder) == [
        ("Śląsk", 1, 1, 1),
        ("Śląsk", 3, 1, 1),
        ("Północ", 4, 1, 0),
        ("Północ", 5, 0, 1),
    ]


def test_rankings(output):
    assert [row[1:] for row in read_written_rows(output / "companies/rankings")] == [
        (4, 8.0, "bottom", 1, True),
        (5, 8.0, "bottom", 2, True),
        (4, 8.0, "top", 1, True),
        (5, 8.0, "top", 2, True),
        (1, 17.0, "bottom", 1, True),
        (3, 7994.99, "bottom", 2, False),
        (3, 7994.99, "top", 1, True),
        (1, 17.0, "top", 2, False),
    ]


def test_promotion_coverage(output):
    assert sort_rows(
        (row[8], row[1], *row[9:])
        for row in read_written_rows(output / "companies/promo_coverage")
    ) == [
        (1, "PR1", 6.15, day(2), True),
        (1, "PR1", 7.38, day(4), True),
        (1, "PR2", None, None, False),
        (3, "PR1", 6.15, day(4), True),
        (3, "PR2", 9999.99, day(2), True),
        (4, "PR3", None, day(2), True),
        (5, "PR3", 8.4, day(4), True),
    ]


def test_rerun_overwrites_stale_and_partial_output(spark, output, tmp_path):
    other_source = write_source(
        tmp_path / "other", registry=REGISTRY.replace("Północ", "Gone")
    )
    jobs.run_reports(spark, other_source, tmp_path / "out", threshold=10, list_length=1)
    rankings = read_written_rows(tmp_path / "out/companies/rankings")
    assert [row[1:3] for row in rankings] == [(4, 8.0), (4, 8.0), (3, -5.0), (1, 7.0)]
    (tmp_path / "out/companies/turnover/half written.parquet").write_text("PAR1")
    (tmp_path / "out/notes.txt").write_text("not ours")
    summary_df = jobs.run_reports(
        spark, write_source(tmp_path / "source"), tmp_path / "out"
    )

    def read_rows_by_folder(root):
        return {
            path.parent.relative_to(root): sort_rows(read_written_rows(path.parent))
            for path in list_parquet_files(root)
        }

    assert read_rows_by_folder(tmp_path / "out") == read_rows_by_folder(output)
    assert (tmp_path / "out/notes.txt").exists()
    assert ("report_turnover", 6, 2, 8027.99) in collect_sorted_rows(summary_df)


@pytest.mark.parametrize(
    "source, failure",
    [
        ({"registry": REGISTRY + REGISTRY.splitlines()[1]}, DuplicateShopIdError),
        (
            {"registry": REGISTRY.replace("2019-03-01", "01.03.2019")},
            MalformedInputError,
        ),
        ({"sales": SALES.replace("7.38", "abc")}, MalformedInputError),
    ],
)
def test_strict_mode_fails_before_writing_reports(spark, tmp_path, source, failure):
    with pytest.raises(failure):
        jobs.run_reports(
            spark,
            write_source(tmp_path / "source", **source),
            tmp_path / "out",
            strict=True,
        )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "quarantine",
        "tables",
    }


def test_downstream_jobs_read_imported_tables(spark, tmp_path):
    source_dir = write_source(tmp_path / "source")
    for path in Path(source_dir, "shop_sale").iterdir():
        os.utime(path, (0, datetime(2024, 1, 14, 12, tzinfo=UTC).timestamp()))
    assert jobs.import_tables(spark, source_dir, tmp_path).count() == 10
    tables_dir = str(tmp_path / "tables")
    assert collect_sorted_rows(jobs.delivery_lateness(spark, tables_dir))[0] == (
        1,
        day(1),
        3,
        1,
        0,
        31 / 3,
        12,
    )
    assert collect_sorted_rows(jobs.promo_shop_scorecard(spark, tables_dir))[2] == (
        "Śląsk",
        1,
        2,
        1,
        1,
        1.0,
    )


def test_import_supports_custom_export_date_format(spark, output, tmp_path):
    source_dir = Path(write_source(tmp_path / "source"))
    for path in (
        source_dir / "shop_list/shops.csv",
        source_dir / "shop_promotion/january.csv",
    ):
        path.write_text(
            re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\3.\2.\1", path.read_text("utf-8")),
            "utf-8",
        )
    jobs.import_tables(
        spark, str(source_dir), tmp_path, strict=True, date_format="dd.MM.yyyy"
    )
    for table in ("tables/shops.parquet", "tables/promotions.parquet"):
        assert read_written_rows(tmp_path / table) == read_written_rows(output / table)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_packs_write_all_reports_to_one_folder_per_company(
    spark, output, tmp_path, file_format
):
    (tmp_path / "packs/for_company=Gone/part=turnover").mkdir(parents=True)
    manifest_df = jobs.company_report_packs(
        spark, str(output / "tables"), tmp_path, file_format=file_format
    )
    assert collect_sorted_rows(
        manifest_df.where("company = 'Północ'").drop("company")
    ) == [
        ("promo_price_compliance", 2, None, 1),
        ("report_expansion", 2, None, None),
        ("report_format_mix", 3, None, None),
        ("report_promo_coverage", 2, None, None),
        ("report_rankings", 4, 32.0, None),
        ("report_registry", 1, None, None),
        ("report_sales_lines", 2, 16.0, None),
        ("report_turnover", 2, 16.0, None),
    ]
    north_dir, silesia_dir = sorted((tmp_path / "packs").glob("for_company=*"))
    assert (
        len(list(north_dir.iterdir())) == 9
        and (silesia_dir / "part=sales_lines/for_shop=1/section=anomaly").is_dir()
    )
    read_file = (
        pd.read_csv
        if file_format == "csv"
        else lambda path: pq.ParquetFile(path).read().to_pandas()
    )
    assert not any(
        read_file(path).isin(["Śląsk"]).any(axis=None)
        for path in north_dir.rglob(f"*.{file_format}")
    )
    assert list(
        read_file(next(north_dir.glob(f"part=turnover/*.{file_format}")))
    ) == list(labels.COMPANY_TURNOVER.values())


def test_cli_writes_csv_reports(spark, tmp_path, capsys):
    cli.main(
        [
            "run_reports",
            write_source(tmp_path / "source"),
            "--output-dir",
            str(tmp_path),
            "--file-format",
            "csv",
        ]
    )
    turnover_pdf = pd.read_csv(next((tmp_path / "headquarters/turnover").glob("*.csv")))
    assert list(turnover_pdf) == list(labels.TURNOVER.values())
    assert tuple(turnover_pdf.iloc[2]) == ("Śląsk", 1, "2024-01-02", 6.5, 13.35, 11.0)
    assert "8027.99" in capsys.readouterr().out
