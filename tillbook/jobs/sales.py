"""Sales line, turnover and shop ranking jobs. Lines with a gross total of `threshold` or more are anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.jobs.quality import report_duplicate_ids
from tillbook.operators import lines, rankings, turnover
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.operators.rankings import DEFAULT_TOP_K
from tillbook.sinks import reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_sales, read_shops


def report_sales_lines(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish each franchisee's sales lines with totals and margin, listing anomalies in a separate section."""
    output = Output.at(spark, output_dir, file_format)
    shops = read_shops(spark, tables_dir)
    report_duplicate_ids(shops, output, strict)
    return output.publish(
        reports.SALES_LINES,
        lines.build_line_report(read_sales(spark, tables_dir), shops, threshold),
    )


def report_turnover(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish daily turnover per shop (at cost, gross and net) for headquarters and each company."""
    output = Output.at(spark, output_dir, file_format)
    shops = read_shops(spark, tables_dir)
    report_duplicate_ids(shops, output, strict)
    daily_turnover = turnover.compute_daily_turnover(
        read_valid_sales(spark, tables_dir, threshold), shops
    )
    return output.publish(reports.TURNOVER, daily_turnover)


def report_rankings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish each company's top and bottom shops by net sales."""
    valid_sales = read_valid_sales(spark, tables_dir, threshold)
    shops = read_shops(spark, tables_dir)
    ranked_shops = rankings.rank_top_and_bottom_shops(valid_sales, shops, list_length)
    return Output.at(spark, output_dir, file_format).publish(
        reports.RANKINGS, ranked_shops
    )


def monthly_rankings(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each company's top and bottom shops for every month in the input."""
    valid_sales = read_valid_sales(spark, tables_dir, threshold)
    shops = read_shops(spark, tables_dir)
    return rankings.rank_top_and_bottom_shops_by_month(valid_sales, shops, list_length)


def shop_net_sales(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every shop's net sales, with its rank and share within its company."""
    return rankings.rank_all_shops(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def ranking_moves(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute monthly rank changes within each company, to spot trends before a shop reaches the top or bottom."""
    return rankings.compute_monthly_rank_changes(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def turnover_reconciliation(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Reconcile reported turnover with the shops' raw sales, per month and to the cent."""
    return turnover.reconcile_turnover(
        read_sales(spark, tables_dir), read_shops(spark, tables_dir), threshold
    )


def turnover_rollup(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Roll up monthly and overall turnover by shop, company and network into one table with consistent totals."""
    return turnover.compute_rollup(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def vat_summary(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each shop's monthly net sales, gross sales and VAT by rate for its tax return."""
    return turnover.compute_vat_by_rate(read_valid_sales(spark, tables_dir, threshold))


def rolling_turnover(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute daily net sales with trailing-week, month-to-date and same-day-last-week values."""
    return turnover.compute_rolling_sales(
        read_valid_sales(spark, tables_dir, threshold)
    )


def like_for_like_growth(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute month-on-month growth per company, excluding shops that opened, closed or rarely reported."""
    return turnover.compute_like_for_like(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def format_productivity(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compare each company's shop formats by daily net sales per shop, square metre, till and employee."""
    valid_sales = read_valid_sales(spark, tables_dir, threshold)
    shops = read_shops(spark, tables_dir)
    return turnover.compute_productivity_by_format(valid_sales, shops)
