"""Tests for reading tables and raw CSV. The malformed lines are synthetic test data."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    day,
    create_df,
    read_output,
    collect_sorted_rows,
    make_sale,
    shop,
    write_tables,
)
from tillbook import jobs, streaming
from tillbook.errors import MalformedInputError
from tillbook.jobs.ingest import ingest_sales_folder
from tillbook.sinks.output import Output
from tillbook.sources import exports, folders, sales_files
from tillbook.sources.archive import unpack_files, unpack_lines
from tillbook.sources.folders import list_files
from tillbook.sources.records import rejected
from tillbook.sources.tables import (
    read_registry_archive,
    read_sales,
    read_sales_archive,
)


@pytest.fixture(scope="module")
def archive(spark, awkward_tables):
    return read_sales_archive(spark, awkward_tables)


@pytest.fixture(scope="module")
def drop_folder(archive, tmp_path_factory):
    return unpack_files(
        archive, str(tmp_path_factory.mktemp("unpacked") / "drop [ż] 100%")
    )


def test_nan_in_table_is_treated_as_null(spark, tmp_path):
    lines = [make_sale(1, unit_gross=float("nan")), make_sale(1, quantity=float("nan"))]
    turnover = jobs.report_turnover(
        spark, write_tables(tmp_path, shops=[shop(1)], shop_sales=lines)
    )
    assert collect_sorted_rows(turnover) == [("North", 1, day(2), 3.0, 0.0, 5.0)]


def test_unpack_preserves_file_names_and_prevents_path_traversal(
    spark, archive, drop_folder
):
    listing = list_files(spark, drop_folder, recursive=True)
    assert collect_sorted_rows(listing, "file_name", "size") == collect_sorted_rows(
        archive.select("file_name", F.octet_length("content"))
    )
    assert (
        list_files(spark, drop_folder.rpartition("/")[0], recursive=True)
        .filter("path NOT LIKE 'drop%'")
        .isEmpty()
    )


@pytest.mark.parametrize("block_bytes", [700, 2900, 10**7])
def test_parsed_records_are_independent_of_block_size(
    spark, monkeypatch, archive, drop_folder, block_bytes
):
    monkeypatch.setattr(folders, "_OPENING_BYTES", 1)
    expected = sales_files.parse_archived_records(archive)
    records = sales_files.read_folder_records(
        list_files(spark, drop_folder), drop_folder, block_bytes
    )
    assert collect_sorted_rows(
        sales_files.to_sales_lines(records)
    ) == collect_sorted_rows(sales_files.to_sales_lines(expected))
    assert collect_sorted_rows(rejected(records)) == collect_sorted_rows(
        rejected(expected)
    )


def test_blocks_shorter_than_a_line_do_not_drop_or_duplicate_records(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(folders, "_OPENING_BYTES", 1)
    lines = [f"{shop_id},17,1,23,3,6.15,5,2024-01-02" for shop_id in range(4)]
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["\ufeff", " " * 30, awkward.HEADER, *lines]), newline=""
    )
    records = sales_files.read_folder_records(
        list_files(spark, str(tmp_path)), str(tmp_path), block_bytes=16
    )
    assert collect_sorted_rows(records, "shop_id", "reason") == [
        (None, None),
        *((shop_id, None) for shop_id in range(4)),
    ]


def test_folder_ingestion_loads_each_file_once_and_preserves_its_name(spark, tmp_path):
    names = [".a.csv", "_b.csv", "c%25.csv", "d+[1] 10:30.csv"]
    folder = tmp_path / "in"
    (folder / "old").mkdir(parents=True)
    for name in [*names, "old/f.csv"]:
        (folder / name).write_text(f"{awkward.HEADER}\n1,17,1,23,3,6.15,5,2024-01-02")
    assert collect_sorted_rows(list_files(spark, str(folder)), "file_name") == [
        (name,) for name in names
    ]
    loaded_df = ingest_sales_folder(
        str(folder), Output.at(spark, tmp_path), strict=True
    )
    assert collect_sorted_rows(loaded_df, "source_file") == [(name,) for name in names]
    for _ in range(2):
        streaming.watch_sales_folder(spark, str(folder), tmp_path)
    assert collect_sorted_rows(
        Output.at(spark, tmp_path).read_table("streamed_lines", loaded_df.schema)
    ) == collect_sorted_rows(loaded_df)


def test_malformed_records_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    malformed_lines = {
        '1,"17,1,23,3,6.15,5,2024-01-02': "unclosed_quote",
        "1,17,1,23,3,6.15,5": "wrong_field_count",
        "NA,17,1,23,3,6.15,5,2024-01-02": "missing_shop_id",
        "S-1,17,1,23,3,6.15,5,2024-01-02": "malformed_shop_id",
        "1,17,1,23,3,abc,5,2024-01-02": "malformed_unit_gross",
        "1,17,1,23,3,6.15,5,31.01.2024": "malformed_sale_date",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join(
            [awkward.HEADER, *malformed_lines, "1, 017 ,N/A,,3,6.15,5,2024-03-15"]
        )
    )
    (tmp_path / "in/b.csv").write_text("Shop_ID;Kod\n1;17")
    (tmp_path / "in/c.csv").touch()
    lines = ingest_sales_folder(
        str(tmp_path / "in"), Output.at(spark, tmp_path), strict=False
    )
    assert collect_sorted_rows(lines) == [
        (1, " 017 ", None, None, 3.0, 6.15, 5.0, day(15, 3), "a.csv")
    ]
    assert collect_sorted_rows(
        read_output(spark, tmp_path, "quarantine/shop_sales")
    ) == [
        *sorted(("a.csv", line, reason) for line, reason in malformed_lines.items()),
        ("b.csv", "Shop_ID;Kod", "missing_columns"),
        ("c.csv", None, "empty_file"),
    ]


@pytest.mark.parametrize(
    "job, source, name",
    [
        (jobs.load_shop_registry, "registry_csv", "shops"),
        (jobs.load_promotions, "promotion_csv", "promotions"),
    ],
)
def test_loaded_quarantined_and_skipped_counts_reconcile_with_input(
    spark, awkward_tables, tmp_path, job, source, name
):
    lines = awkward.generate_tables(seed=1)[source]
    skipped_count = sum(
        line["line_no"] == 1 or not line["line"].strip() for line in lines
    )
    loaded_count = job(spark, awkward_tables, tmp_path).count()
    assert loaded_count + read_output(
        spark, tmp_path, f"quarantine/{name}"
    ).count() + skipped_count == len(lines)


@pytest.mark.parametrize(
    "job", [jobs.load_shop_registry, jobs.load_promotions, jobs.load_sales_files]
)
def test_strict_loading_fails_and_writes_no_table(spark, awkward_tables, tmp_path, job):
    with pytest.raises(MalformedInputError):
        job(spark, awkward_tables, tmp_path, strict=True)
    assert not (tmp_path / "tables").exists()


def test_quarantine_summary_matches_quarantined_records(
    spark, awkward_tables, tmp_path
):
    load_jobs = {
        "shops": jobs.load_shop_registry,
        "shop_sales": jobs.load_sales_files,
        "promotions": jobs.load_promotions,
    }
    files_by_reason = defaultdict(list)
    for name, load_job in load_jobs.items():
        load_job(spark, awkward_tables, tmp_path)
        for row in read_output(spark, tmp_path, f"quarantine/{name}").collect():
            files_by_reason[name, row.reason].append(row.file_name)
    expected = [
        (*key, len(names), len(set(names)), min(names))
        for key, names in files_by_reason.items()
    ]
    assert collect_sorted_rows(
        jobs.quarantine_summary(spark, awkward_tables)
    ) == sorted(expected)


def test_partitioned_table_reads_same_as_unpartitioned(spark, tmp_path):
    sales = create_df(
        spark,
        "shop_sales",
        [make_sale(1), make_sale(2, sale_date=None), make_sale(3, quantity=5000.0)],
    )
    sales.withColumn("load", F.lit(1)).write.partitionBy("load", "sale_date").parquet(
        f"{tmp_path}/shop_sales.parquet"
    )
    assert collect_sorted_rows(read_sales(spark, str(tmp_path))) == collect_sorted_rows(
        sales
    )
    assert collect_sorted_rows(
        streaming.stream_anomaly_split(spark, str(tmp_path))
    ) == [(*collect_sorted_rows(sales)[2], 30750.0)]


def test_large_export_round_trips_through_multiple_part_files(
    spark, monkeypatch, awkward_tables, tmp_path
):
    monkeypatch.setattr(folders, "_OPENING_BYTES", 1)
    lines = read_registry_archive(spark, awkward_tables)
    expected = collect_sorted_rows(
        exports.get_archived_export_lines(lines).filter("line <> ''"), "line"
    )
    folder = unpack_lines(lines, str(tmp_path), lines_per_file=25)
    assert len(list(tmp_path.glob("export*.csv"))) == 3
    assert (
        collect_sorted_rows(
            exports.read_export_lines(spark, folder, block_bytes=500).filter(
                "line <> ''"
            ),
            "line",
        )
        == expected
    )
