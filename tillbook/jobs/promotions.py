"""Promotion coverage, price compliance and uplift jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import promotions
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.session import tuned_for_repetitive_rows
from tillbook.sinks import labels, reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_promotions, read_shops


def _read_inputs(
    spark: SparkSession, tables_dir: str, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    valid_sales = read_valid_sales(spark, tables_dir, threshold)
    return (
        valid_sales,
        read_shops(spark, tables_dir),
        read_promotions(spark, tables_dir),
    )


def report_promo_coverage(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish each company's promotion coverage by shop: prices charged and promoted products with no sales."""
    coverage = promotions.coverage(
        *_read_inputs(spark, tables_dir, threshold), counted=True
    )
    return Output.at(spark, output_dir, file_format).publish(
        reports.PROMO_COVERAGE, coverage
    )


def promo_coverage_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Export promotion coverage as CSV for spreadsheets, with all columns as strings and a placeholder for nulls."""
    coverage = promotions.coverage(
        *_read_inputs(spark, tables_dir, threshold), counted=True
    )
    formatted_coverage = promotions.format_coverage_as_text(
        coverage, labels.NULL_PLACEHOLDER
    )
    return Output.at(spark, output_dir, "csv").publish(
        reports.PROMO_COVERAGE_EXPORT, formatted_coverage
    )


def promo_window_sales(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute promotion coverage using only the sales within each promotion period."""
    return promotions.coverage(
        *_read_inputs(spark, tables_dir, threshold), within_period=True
    )


def promo_price_compliance(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    tolerance_cents: int = 0,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish, for each company, how many lines its shops sold at, below and above the promotional price."""
    compliance = promotions.price_compliance(
        *_read_inputs(spark, tables_dir, threshold), tolerance_cents
    )
    with tuned_for_repetitive_rows(spark):
        return Output.at(spark, output_dir, file_format).publish(
            reports.PROMO_COMPLIANCE, compliance
        )


def promo_shop_scorecard(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each shop on promotion coverage and price compliance."""
    return promotions.shop_scorecard(*_read_inputs(spark, tables_dir, threshold))


def promo_conflicts(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find days on which a company promotes the same product at different prices, and the affected sales."""
    return promotions.find_price_conflicts(*_read_inputs(spark, tables_dir, threshold))


def promo_uplift(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compare each promotion's daily quantity sold with a baseline of the preceding two weeks."""
    return promotions.compute_uplift(*_read_inputs(spark, tables_dir, threshold))


def promo_discount_depth(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Check that promotions are real discounts relative to each shop's lowest price in the previous 30 days."""
    return promotions.compute_discount_depth(
        *_read_inputs(spark, tables_dir, threshold)
    )


def promo_price_overruns(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find shops that lose margin by still charging the promotional price after the promotion ends."""
    return promotions.find_overruns(*_read_inputs(spark, tables_dir, threshold))
