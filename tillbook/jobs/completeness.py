"""Data completeness reports for shop sales feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.jobs.period import REPORTING_MONTHS
from tillbook.operators import completeness
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.sinks import reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_shops


def report_completeness(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish sales data completeness by shop and date for headquarters, in long and pivoted formats."""
    output = Output.at(spark, output_dir, file_format)
    reporting_shops_df = completeness.get_reporting_shops(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )
    output.publish(
        reports.COMPLETENESS_BY_DATE, completeness.pivot_by_date(reporting_shops_df)
    )
    return output.publish(
        reports.COMPLETENESS, completeness.build_daily_completeness(reporting_shops_df)
    )


def completeness_pivot(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Pivot the completeness report for headquarters to one row per shop and one column per reported date."""
    valid_df = read_valid_sales(spark, tables_dir, threshold)
    shops_df = read_shops(spark, tables_dir)
    return completeness.pivot_by_date(
        completeness.get_reporting_shops(valid_df, shops_df)
    )


def completeness_matrix(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Build a completeness matrix by shop and month, with a fixed set of 31 day columns."""
    return completeness.build_month_matrix(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def calendar_completeness(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    months: Sequence[date] = REPORTING_MONTHS,
) -> DataFrame:
    """Compare each shop's reported days with its membership days, including shops that sent no data."""
    valid_df = read_valid_sales(spark, tables_dir, threshold)
    shops_df = read_shops(spark, tables_dir)
    return completeness.compute_membership_completeness(valid_df, shops_df, months)


def reporting_gaps(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find gaps of three or more days in which a shop reported no data while other shops did."""
    return completeness.find_reporting_gaps(
        read_valid_sales(spark, tables_dir, threshold)
    )
