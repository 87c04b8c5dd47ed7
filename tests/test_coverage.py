"""Tests for promotion coverage and its export to per-shop files. All shops, promotions and sales are synthetic."""

import csv
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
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
from tests.test_plans import get_executed_plan
from tillbook import jobs
from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import promotions
from tillbook.operators.lines import valid_lines
from tillbook.plans.repeats import REPEAT_COUNT_COLUMN, repeated_batches
from tillbook.sinks import reports, shop_files
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_promotions, read_shops


@pytest.fixture
def tables(tmp_path):
    """Shop 1 sells the promoted product 300 times on one day and once the day before; shop 2 never does."""
    sales = [
        *[make_sale(1, sale_date=day(3))] * 300,
        make_sale(1, sale_date=day(2)),
        make_sale(2, ean="5"),
    ]
    return write_tables(
        tmp_path,
        shops=[shop(1), shop(2)],
        shop_sales=sales,
        promotions=[make_promotion()],
    )


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record how many rows are shuffled and sorted for each report written directly by Spark tasks."""
    row_counts = []
    original_write = shop_files.written_by_tasks

    def count_and_write(df, *args):
        row_counts.append(df.count())
        return original_write(df, *args)

    monkeypatch.setattr(shop_files, "written_by_tasks", count_and_write)
    return row_counts


@pytest.mark.parametrize("mounted", [True, False])
def test_export_sorts_distinct_rows_and_writes_all_duplicates(
    spark, tables, sorted_rows, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(shop_files, "is_mounted", lambda *_: mounted)
    result_df = jobs.promo_coverage_export(spark, tables, tmp_path / "out")
    part_files = sorted((tmp_path / "out").rglob("*.csv"))
    written_rows = [
        tuple(row)
        for path in part_files
        for row in csv.reader(path.read_text(encoding="utf-8").splitlines()[1:])
    ]
    assert [row[-1] for row in written_rows] == [
        "2024-01-02",
        *["2024-01-03"] * 300,
        "BRAK",
    ]
    assert sorted(map(tuple, result_df.drop("report_shop_id").collect())) == sorted(
        written_rows
    )
    assert sorted_rows == ([3] if mounted else [])


def test_report_sorts_distinct_rows_and_writes_all_duplicates(
    spark, tables, sorted_rows, tmp_path
):
    result_df = jobs.report_promo_coverage(spark, tables, tmp_path / "out")
    part_files = sorted((tmp_path / "out").rglob("*.parquet"))
    written_rows = [
        tuple(row.values())
        for path in part_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [row[-2:] for row in written_rows] == [
        (day(2), True),
        *[(day(3), True)] * 300,
        (None, False),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        written_rows
    ) and sorted_rows == [3]


def test_report_packs_sort_distinct_coverage_rows_and_write_all_duplicates(
    spark, tables, sorted_rows, tmp_path
):
    manifest_df = jobs.company_report_packs(spark, tables, tmp_path / "out")
    assert (
        dict(collect_sorted_rows(manifest_df, "report", "row_count"))[
            "report_promo_coverage"
        ]
        == 302
    )
    assert sorted(sorted_rows) == [3, 302]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_observation_counts_all_rows(spark, tables, tmp_path, file_format):
    inputs = (
        read_valid_sales(spark, tables, 10_000),
        read_shops(spark, tables),
        read_promotions(spark, tables),
    )
    output = Output.at(spark, tmp_path / "out", file_format)
    observation = Observation()
    coverage_df = promotions.coverage(*inputs, counted=True)
    count_expr = F.count("*").alias("rows")
    result_df = output.publish(
        reports.PROMO_COVERAGE,
        coverage_df,
        watch=lambda df: df.observe(observation, count_expr),
    )
    assert (
        observation.get["rows"]
        == output.read_report(reports.PROMO_COVERAGE, result_df.schema).count()
        == 302
    )


@pytest.mark.parametrize(
    "job",
    [jobs.promo_coverage_export, jobs.report_promo_coverage, jobs.promo_window_sales],
)
def test_unsold_promotions_are_found_without_anti_join_or_hash_shuffle(
    spark, tables, job
):
    plan = get_executed_plan(job(spark, tables))
    assert "LeftAnti" not in plan and "Exchange hashpartitioning" not in plan


def test_shop_in_two_companies_uses_promotion_periods_per_company(spark):
    shops_df = create_df(spark, "shops", [shop(1), shop(1, company="South")])
    promos = [
        make_promotion(),
        make_promotion(promo_ean=None),
        make_promotion(valid_to=None),
    ]
    promos = create_df(
        spark,
        "promotions",
        [*promos, make_promotion(company="South", valid_from=day(20))],
    )
    coverage_df = promotions.coverage(
        valid_lines(create_df(spark, "shop_sales", [make_sale(1)])),
        shops_df,
        promos,
        within_period=True,
    )
    assert collect_sorted_rows(coverage_df, "company", "sold") == [
        *[("North", False)] * 2,
        ("North", True),
        ("South", False),
    ]


def test_large_repeat_count_expands_in_order_with_bounded_batch_size():
    batches = list(
        repeated_batches(
            pa.record_batch(
                {"value": ["a", None, "c"], REPEAT_COUNT_COLUMN: [1, 100_000, 2]}
            )
        )
    )
    assert pa.Table.from_batches(batches).to_pydict() == {
        "value": ["a", *[None] * 100_000, "c", "c"]
    }
    assert max(map(len, batches)) <= 10_000
