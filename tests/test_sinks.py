"""Tests for partitioned report output and stored tables."""

import csv

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    make_promotion,
    collect_sorted_rows,
    make_sale,
    shop,
    write_tables,
)
from tillbook import files, jobs
from tillbook.sinks import labels, reports, stored_table
from tillbook.sinks.output import Output
from tillbook.sinks.stored_table import make_sum_merge, make_upsert_merge

EDGE_CASE_NAMES = [
    "North",
    "NORTH",
    "North ",
    "",
    "a/b",
    "a%2Fb",
    "..",
    "007",
    'say "hi",\nbye',
    "ż" * 1000,
    "unassigned",
]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_round_trips_with_one_partition_per_company(
    spark, tmp_path, file_format
):
    shops = create_df(
        spark,
        "shops",
        [
            shop(n, company=name, shop_name=name)
            for n, name in enumerate(EDGE_CASE_NAMES)
        ],
    )
    output = Output.at(spark, tmp_path, file_format)
    output.publish(reports.REGISTRY, shops)
    for audience in reports.REGISTRY.audiences:
        assert collect_sorted_rows(
            output.read_report(reports.REGISTRY, shops.schema, audience)
        ) == collect_sorted_rows(shops)
        folders = (tmp_path / audience.folder / "registry").glob("for_company=*")
        assert len({folder.name.lower() for folder in folders}) == len(EDGE_CASE_NAMES)


def test_rerun_drops_stale_partitions_despite_dynamic_overwrite_mode(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for company in ("Old", "New"):
        result = Output.at(spark, tmp_path).publish(
            reports.REGISTRY, create_df(spark, "shops", [shop(1, company=company)])
        )
    assert collect_sorted_rows(result, "company") == [("New",)]


def test_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError, match="xlsx"):
        Output.at(spark, None, "xlsx")


def test_coverage_export_has_eleven_labelled_columns_per_shop(spark, tmp_path):
    sales = [make_sale(1), make_sale(2, ean="5")]
    tables = write_tables(
        tmp_path,
        shops=[shop(1), shop(2)],
        shop_sales=sales,
        promotions=[make_promotion()],
    )
    jobs.promo_coverage_export(spark, tables, tmp_path / "out")
    promotion_fields = [
        "leaflet",
        "Winter",
        "2024-01-01",
        "2024-01-31",
        "North",
        "17",
        "6.15",
        "BRAK",
    ]
    for shop_id, sale_fields in {
        1: ["1", "6.15", "2024-01-02"],
        2: ["BRAK"] * 3,
    }.items():
        (part,) = tmp_path.glob(
            f"out/companies/promo_coverage_export/for_company=North-*/for_shop={shop_id}/*.csv"
        )
        header, *rows = csv.reader(part.read_text(encoding="utf-8").splitlines())
        assert header == list(labels.PROMO_COVERAGE.values())[:11] and rows == [
            promotion_fields + sale_fields
        ]


def test_price_compliance_sort_is_distributed_for_single_company(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = {
        "shops": [shop(n) for n in range(200)],
        "shop_sales": [make_sale(n) for n in range(200)],
    }
    tables = write_tables(tmp_path, promotions=[make_promotion()], **rows)
    result = jobs.promo_price_compliance(spark, tables, tmp_path / "out")
    rows_per_file = [
        count for _, count in result.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 200 and max(rows_per_file) < 50


@pytest.fixture
def table(spark, tmp_path):
    numbers_table = Output.at(spark, tmp_path).stored_table(
        "numbers", spark.range(0).schema
    )
    numbers_table.update(spark.range(6), name="first")
    return numbers_table


def ids(table):
    return [row[0] for row in collect_sorted_rows(table.read())]


def test_update_writes_only_new_rows(spark, table):
    files_before = set(table.read().inputFiles())
    table.update(spark.range(9, 10))
    assert ids(table) == [0, 1, 2, 3, 4, 5, 9] and not table.superseded_folders()
    assert collect_sorted_rows(
        spark.read.parquet(*set(table.read().inputFiles()) - files_before)
    ) == [(9,)]


@pytest.mark.parametrize(
    "merge, expected",
    [(make_sum_merge("key"), [12, 9]), (make_upsert_merge("key"), [6, 5])],
)
def test_layer_compaction_preserves_rows(spark, tmp_path, monkeypatch, merge, expected):
    monkeypatch.setattr(stored_table, "LAYERS_PER_GENERATION", 2)
    df = spark.range(7).select(
        (F.col("id") % 2).alias("key"), F.col("id").alias("value")
    )
    values_table = Output.at(spark, tmp_path).stored_table("values", df.schema, merge)
    for value in range(7):
        values_table.update(df.filter(F.col("value") == value))
    assert collect_sorted_rows(values_table.read()) == list(enumerate(expected))
    assert (
        len(list(tmp_path.glob("tables/values/data/*")))
        - len(values_table.superseded_folders())
        == 3
    )


def test_named_update_is_idempotent(spark, table):
    for _ in range(2):
        table.update(spark.range(1), name="batch_0")
    assert ids(table) == [0, 0, 1, 2, 3, 4, 5] and table.updates() == [
        "first",
        "batch_0",
    ]


def test_failed_update_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_text", lambda *_: 1 / 0)
        table.update(spark.range(2), name="late")
    assert ids(table) == [0, 1, 2, 3, 4, 5]
    table.update(spark.range(2), name="late")
    assert ids(table) == [0, 0, 1, 1, 2, 3, 4, 5]
