"""End-to-end reporting pipeline, from the three raw CSV inputs to the reports for all audiences."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.functions.csv_text import ISO_DATE
from tillbook.functions.money import from_cents, to_decimal_cents
from tillbook.jobs.ingest import (
    PROMOTIONS_FOLDER,
    REGISTRY_FOLDER,
    SALES_FOLDER,
    ingest_source_folder,
)
from tillbook.jobs.quality import report_duplicate_ids
from tillbook.operators import (
    completeness,
    lines,
    network,
    promotions,
    rankings,
    registry,
    turnover,
)
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.operators.rankings import DEFAULT_TOP_K
from tillbook.plans.workspace import materialize, new_scratch_path, run_concurrently
from tillbook.session import tuned_for_small_files
from tillbook.sinks import reports
from tillbook.sinks.output import Output, Report
from tillbook.sources.archive import unpack_files, unpack_lines
from tillbook.sources.tables import (
    read_promotion_archive,
    read_registry_archive,
    read_sales_archive,
)


def run_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
    strict: bool = False,
    file_format: str = "parquet",
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Write all ten reports from the CSV files in `shop_list/`, `shop_sale/` and `shop_promotion/`.

    The CSV files are parsed once into typed tables shared by all reports. Returns one row of control totals
    per report, collected during the write. With `strict`, malformed input or a duplicate shop ID fails the
    run before any report is written.
    """
    output = Output.at(spark, output_dir, file_format)
    return _run_pipeline(
        source_dir,
        output,
        _publish_with_observed_totals,
        threshold,
        list_length,
        strict,
        date_format,
    )


def run_all_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
    strict: bool = False,
    file_format: str = "parquet",
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Restore the three archived CSV inputs to a source folder and write all ten reports from it.

    Replays are used for verification, so control totals are computed by reading back the written files.
    """
    source_dir = new_scratch_path(spark, "source")
    source_path = partial(files.join, source_dir)
    run_concurrently(
        spark,
        lambda: unpack_lines(
            read_registry_archive(spark, tables_dir), source_path(REGISTRY_FOLDER)
        ),
        lambda: unpack_files(
            read_sales_archive(spark, tables_dir), source_path(SALES_FOLDER)
        ),
        lambda: unpack_lines(
            read_promotion_archive(spark, tables_dir), source_path(PROMOTIONS_FOLDER)
        ),
    )
    output = Output.at(spark, output_dir, file_format)
    return _run_pipeline(
        source_dir,
        output,
        _publish_with_read_back_totals,
        threshold,
        list_length,
        strict,
        date_format,
    )


def _run_pipeline(
    source_dir: str,
    output: Output,
    publish: Callable[[Output, Report, DataFrame], DataFrame],
    threshold: float,
    list_length: int,
    strict: bool,
    date_format: str,
) -> DataFrame:
    """Ingest the source folder and write each report with `publish`, which returns its control totals."""
    spark = output.spark
    shops_df, sales_df, promotions_df = ingest_source_folder(
        source_dir, output, strict, date_format
    )
    report_duplicate_ids(shops_df, output, strict)
    valid_df = lines.valid_lines(sales_df, threshold)
    # Pre-aggregate once, since three reports need only daily totals per shop rather than line-level data.
    shop_days_df = materialize(turnover.shop_days(valid_df))

    def build_completeness_report() -> DataFrame:
        reporting_shops_df = completeness.get_reporting_shops(shop_days_df, shops_df)
        output.publish(
            reports.COMPLETENESS_BY_DATE, completeness.pivot_by_date(reporting_shops_df)
        )
        return completeness.build_daily_completeness(reporting_shops_df)

    report_builders = [
        (
            reports.SALES_LINES,
            lambda: lines.build_line_report(sales_df, shops_df, threshold),
        ),
        (
            reports.PROMO_COVERAGE,
            lambda: promotions.coverage(
                valid_df, shops_df, promotions_df, counted=True
            ),
        ),
        (reports.COMPLETENESS, build_completeness_report),
        (
            reports.TURNOVER,
            lambda: turnover.compute_daily_turnover(shop_days_df, shops_df),
        ),
        (
            reports.RANKINGS,
            lambda: rankings.rank_top_and_bottom_shops(
                shop_days_df, shops_df, list_length
            ),
        ),
        (reports.REGISTRY, lambda: registry.filter_clean_shops(shops_df)),
        (reports.EXPANSION, lambda: network.compute_expansion_by_year(shops_df)),
        (reports.ACTIVE_SHOPS, lambda: registry.filter_active_shops(shops_df)),
        (reports.ACTIVE_COUNTS, lambda: network.count_active_shops(shops_df)),
        (reports.FORMAT_MIX, lambda: network.format_mix(shops_df)),
    ]

    def build_and_publish(report: Report, build: Callable[[], DataFrame]) -> DataFrame:
        return publish(output, report, build()).select(
            F.lit(f"report_{report.name}").alias("report"), "*"
        )

    with tuned_for_small_files(spark):
        control_totals = run_concurrently(
            spark, *(partial(build_and_publish, *entry) for entry in report_builders)
        )
    return output.write_table(
        "run_summary", reduce(DataFrame.unionByName, control_totals).hint("rebalance")
    )


def _control_total_aggregates(rows: DataFrame) -> list[Column]:
    net_total = (
        F.col("net_total")
        if "net_total" in rows.columns
        else F.lit(None).cast("double")
    )
    return [
        F.count("*").alias("row_count"),
        F.size(F.collect_set("company")).cast("long").alias("companies"),
        from_cents(F.sum(to_decimal_cents(net_total))).alias("net_total"),
    ]


def _publish_with_observed_totals(
    output: Output, report: Report, rows: DataFrame
) -> DataFrame:
    observation = Observation()
    agg_exprs = _control_total_aggregates(rows)
    output.publish(report, rows, watch=lambda df: df.observe(observation, *agg_exprs))
    metrics = (
        F.lit(observation.get[field.name]).cast(field.dataType).alias(field.name)
        for field in rows.agg(*agg_exprs).schema
    )
    return output.spark.range(1, numPartitions=1).select(*metrics)


def _publish_with_read_back_totals(
    output: Output, report: Report, rows: DataFrame
) -> DataFrame:
    rows = output.publish(report, rows)
    return output.read_report(report, rows.schema, only={"company", "net_total"}).agg(
        *_control_total_aggregates(rows)
    )
