"""Reports partitioned by shop. All names are synthetic; some are edge cases for file systems and CSV."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    make_promotion,
    collect_sorted_rows,
    make_sale,
    shop,
    write_tables,
)
from tests.test_sinks import EDGE_CASE_NAMES
from tillbook import jobs
from tillbook.operators.lines import build_line_report
from tillbook.sinks import reports, shop_files
from tillbook.sinks.output import Audience, Output, Report


@pytest.fixture
def lines(spark):
    names = [*EDGE_CASE_NAMES, " Łęgi\t\r\n", "#😀\\", None]
    shops = [shop(n, company=name) for n, name in enumerate(names)] + [
        shop(0, company="Second")
    ]
    sales = [
        make_sale(n, ean=name, sale_date=day(date))
        for n, name in enumerate(names)
        for date in (9, 3)
    ]
    sales += [
        make_sale(1, quantity=1e9),
        make_sale(2, unit_net=None, sale_date=None),
        make_sale(99),
    ]
    report_df = build_line_report(
        create_df(spark, "shop_sales", sales), create_df(spark, "shops", shops)
    )
    return report_df.withColumn("shop_id", F.nullif("shop_id", F.lit(99)))


def list_shop_files(root):
    return [
        path for path in root.rglob("*") if path.is_file() and "/for_shop=" in str(path)
    ]


def assert_matches_spark_writer(lines, file_format, read_file, root, monkeypatch):
    def publish_and_read(name):
        Output.at(lines.sparkSession, root / name, file_format).publish(
            reports.SALES_LINES, lines
        )
        return {
            part.parent.relative_to(root / name): read_file(part)
            for part in (root / name).rglob(f"*.{file_format}")
        }

    mounted = publish_and_read("mounted [1] 50%")
    monkeypatch.setattr(shop_files, "is_mounted", lambda *_: False)
    assert mounted == publish_and_read("remote") != {}
    assert len(list_shop_files(root / "mounted [1] 50%")) == len(mounted)


def test_writes_one_parquet_file_per_shop_matching_spark_writer(
    lines, tmp_path, monkeypatch
):
    assert_matches_spark_writer(
        lines,
        "parquet",
        lambda p: pq.ParquetFile(p).read().to_pylist(),
        tmp_path,
        monkeypatch,
    )


def test_writes_one_file_per_small_shop_with_few_shuffle_partitions(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "'North' AS company", "id % 100 AS shop_id", "xxhash64(id) AS value"
    )
    Output.at(spark, tmp_path).publish(Report("lines", [Audience.SHOPS], ["value"]), df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 100


def test_shop_file_is_complete_and_sorted_across_arrow_batches(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(600).selectExpr(
        "'North' AS company", "id % 2 AS shop_id", "-id AS value"
    )
    Output.at(spark, tmp_path).publish(Report("lines", [Audience.SHOPS], ["value"]), df)
    values = [
        pq.ParquetFile(part).read()["value"].to_pylist()
        for part in sorted(list_shop_files(tmp_path))
    ]
    assert values == [list(range(-598, 1, 2)), list(range(-599, 0, 2))]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_packed_lines_round_trip_with_distributed_file_listing(
    spark, lines, tmp_path, file_format
):
    output = Output.at(spark, tmp_path, file_format)
    output.start_packs(reports.SALES_LINES, lines)
    list_shop_files(tmp_path)[0].with_name(".draft").write_text("half written")
    packed_df = output.read_packed(reports.SALES_LINES, lines.schema)
    assert (
        collect_sorted_rows(packed_df)
        == collect_sorted_rows(lines.filter("company IS NOT NULL"))
        and not packed_df.inputFiles()
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("mounted", [True, False])
def test_control_columns_are_read_back_from_every_shop(
    spark, lines, tmp_path, monkeypatch, file_format, mounted
):
    output = Output.at(spark, tmp_path, file_format)
    columns = ["company", "net_total"]
    output.publish(reports.SALES_LINES, lines)
    monkeypatch.setattr(shop_files, "is_mounted", lambda *_: mounted)
    result = output.read_report(reports.SALES_LINES, lines.schema, only=columns)
    assert (
        collect_sorted_rows(result) == collect_sorted_rows(lines, *columns)
        and bool(result.inputFiles()) != mounted
    )


def test_writes_one_csv_file_per_shop_matching_spark_writer(
    lines, tmp_path, monkeypatch
):
    assert_matches_spark_writer(
        lines, "csv", lambda part: part.read_bytes(), tmp_path, monkeypatch
    )


def test_plain_strings_bypass_csv_formatter(spark):
    df = spark.createDataFrame(
        [("Łęgi", "1.50"), ("a,b", "2.00")], "name string, price string"
    )
    # Only the CSV formatter applies quoteAll, so the quotes show which records went through it.
    line = shop_files.encode_csv_line(
        F.struct("name", "price"), df.schema, {"quoteAll": "true"}
    )
    assert [encoded.decode() for (encoded,) in df.select(line).collect()] == [
        "Łęgi,1.50\n",
        '"a,b","2.00"\n',
    ]


@pytest.mark.parametrize("large_offsets", ["false", "true"])
def test_csv_bytes_match_spark_writer_for_edge_case_strings(
    spark, configure, tmp_path, monkeypatch, large_offsets
):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_offsets})
    # Synthetic inputs: every ASCII character in every position, plus invalid UTF-8.
    texts = [
        template % code
        for code in range(128)
        for template in (b"%c", b"%ca", b"a%c", b"a%cb")
    ]
    texts += [b"", None, b"a\xff", b"\xc5", "żółć😀\u2028".encode()]
    pairs = [pair for text in texts for pair in ((text, b"x"), (b"x", text))]
    values = [("North", n % 3, str(n), *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(values, ["company", "shop", "n", "a", "b"])
    df = df.selectExpr("string(a) AS a", "company", "shop", "n", "string(b) AS b")
    report = Report(
        "texts", [Audience.SHOPS], ["n"], {"a": "No. `1`"}, addressee="shop"
    )

    def publish_and_read(name):
        Output.at(spark, tmp_path / name, "csv").publish(report, df)
        return {
            part.parent.name: part.read_bytes()
            for part in (tmp_path / name).rglob("*.csv")
        }

    mounted = publish_and_read("mounted")
    monkeypatch.setattr(shop_files, "is_mounted", lambda *_: False)
    assert mounted == publish_and_read("remote") and len(mounted) == 3


def test_promo_coverage_rerun_leaves_one_file_per_shop_with_sales(
    spark, tmp_path_factory
):
    output_dir = tmp_path_factory.mktemp("out")
    for active_shop_ids in ([1, 2, 3], [2], []):
        rows = {
            "shops": [shop(1), shop(2), shop(3)],
            "shop_sales": [make_sale(n) for n in active_shop_ids],
        }
        tables = write_tables(
            tmp_path_factory.mktemp("tables"), promotions=[make_promotion()], **rows
        )
        jobs.report_promo_coverage(spark, tables, output_dir)
        assert sorted(part.parent.name for part in list_shop_files(output_dir)) == [
            f"for_shop={n}" for n in active_shop_ids
        ]
        assert (output_dir / "companies/promo_coverage/_SUCCESS").exists()
