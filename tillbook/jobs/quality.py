"""Data quality audits for issues that would distort the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import lines, prices, quality, registry, turnover
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_sales, read_shops


def report_duplicate_ids(shops: DataFrame, output: Output, strict: bool) -> None:
    """Write the registry's duplicate shop ids. If there are any, warn, or fail when `strict` is set."""
    registry.check_duplicate_ids(
        output.write_table("repeated_shop_ids", registry.find_duplicate_ids(shops)),
        strict,
    )


def registry_audit(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """List the registry rows that the network reports would drop or that would fan out a shop's sales in joins."""
    shops = read_shops(spark, tables_dir)
    issues = Output.at(spark, output_dir).write_table(
        "registry_issues", registry.find_registry_issues(shops)
    )
    if strict:
        registry.check_duplicate_ids(registry.find_duplicate_ids(shops), strict)
    return issues


def sales_anomalies(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """List anomalous lines with their company and source file, so they can be sent back for correction."""
    anomalies = lines.filter_anomalies(read_sales(spark, tables_dir), threshold)
    return registry.attach_company(anomalies, read_shops(spark, tables_dir))


def anomaly_summary(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Summarize anomalous lines per shop, including the amount excluded and the number of days lost."""
    return lines.summarize_anomalies_by_shop(read_sales(spark, tables_dir), threshold)


def sales_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile data quality per shop to identify faulty point-of-sale software."""
    return quality.profile_by_shop(read_sales(spark, tables_dir))


def sales_outside_membership(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find turnover from unknown shops, shops without a company, or days outside a shop's membership period."""
    return quality.find_sales_outside_membership(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def barcode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each raw barcode string: its value, check digit and formatting variants."""
    return quality.profile_barcodes(read_sales(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name and so double-count a shop's turnover."""
    return quality.find_duplicate_files(read_sales(spark, tables_dir))


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute, per shop and month, delivery latency and how often a day's sales were split across deliveries."""
    return quality.compute_delivery_latency(read_sales(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find mistyped prices that the fixed threshold misses: more than a factor of three from the usual price."""
    return prices.find_price_outliers(read_sales(spark, tables_dir))


def turnover_outliers(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find days on which a shop's turnover is an outlier relative to its own baseline."""
    return turnover.find_outlier_days(read_valid_sales(spark, tables_dir, threshold))
