"""Shop network reports built from the registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.period import REPORTING_MONTHS, REPORTING_PERIOD_END
from tillbook.operators import network, registry
from tillbook.sinks import reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_shops


def report_registry(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish the cleaned shop registry, including former shops, for each company and headquarters."""
    clean_shops_df = registry.filter_clean_shops(read_shops(spark, tables_dir))
    return Output.at(spark, output_dir, file_format).publish(
        reports.REGISTRY, clean_shops_df
    )


def report_expansion(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish the number of shops that joined and left each company per year."""
    expansion_df = network.compute_expansion_by_year(read_shops(spark, tables_dir))
    return Output.at(spark, output_dir, file_format).publish(
        reports.EXPANSION, expansion_df
    )


def report_active_shops(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish the list of active shops (those with no leave date) for headquarters."""
    active_shops_df = registry.filter_active_shops(read_shops(spark, tables_dir))
    return Output.at(spark, output_dir, file_format).publish(
        reports.ACTIVE_SHOPS, active_shops_df
    )


def report_active_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish active shop counts per company for headquarters, sorted by company name."""
    counts_df = network.count_active_shops(read_shops(spark, tables_dir))
    return Output.at(spark, output_dir, file_format).publish(
        reports.ACTIVE_COUNTS, counts_df
    )


def report_format_mix(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish the format distribution of each company's active shops, with shares and labels for a pie chart."""
    format_mix_df = network.format_mix(read_shops(spark, tables_dir))
    return Output.at(spark, output_dir, file_format).publish(
        reports.FORMAT_MIX, format_mix_df
    )


def shop_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned registry with the year and month each shop joined and left, for cohort analysis."""
    return registry.with_membership_calendar(
        registry.filter_clean_shops(read_shops(spark, tables_dir))
    )


def active_in_month(
    spark: SparkSession, tables_dir: str, *, months: Sequence[date] = REPORTING_MONTHS
) -> DataFrame:
    """For each reporting month, return the shops that were members on at least one day."""
    return network.expand_membership_months(read_shops(spark, tables_dir), months)


def network_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute month-end shop counts over each company's full history."""
    return network.count_members_by_month(read_shops(spark, tables_dir))


def shop_survival(
    spark: SparkSession, tables_dir: str, *, as_of: date = REPORTING_PERIOD_END
) -> DataFrame:
    """Estimate shop survival by format, treating shops that have not left the network as right-censored."""
    return network.estimate_survival_by_format(read_shops(spark, tables_dir), as_of)
