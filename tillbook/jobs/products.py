"""Product-level sales and pricing jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.inputs import read_valid_sales
from tillbook.operators import prices, products, sketches
from tillbook.operators.lines import ANOMALY_THRESHOLD
from tillbook.operators.rankings import DEFAULT_TOP_K
from tillbook.sinks import reports
from tillbook.sinks.output import Output
from tillbook.sources.tables import read_shops


def product_sales(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish monthly volume, turnover and margin per product for each company."""
    totals = products.aggregate_sales_by_product(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )
    return Output.at(spark, output_dir, file_format).publish(
        reports.PRODUCT_SALES, totals
    )


def top_products(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each shop's best-selling products with their share of its net sales."""
    return products.rank_best_sellers(
        read_valid_sales(spark, tables_dir, threshold), list_length
    )


def product_abc(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Assign each company's products to ABC classes: the first 80% of sales, the next 15% and the rest."""
    return products.assign_abc_classes(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def below_cost_sales(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find the products that each shop sold below cost."""
    return products.find_below_cost_sales(
        read_valid_sales(spark, tables_dir, threshold)
    )


def assortment_gaps(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find products missing from a shop's assortment that most shops in its company sell."""
    return products.find_missing_staples(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def probable_stockouts(
    spark: SparkSession,
    tables_dir: str,
    *,
    threshold: float = ANOMALY_THRESHOLD,
    false_discovery_rate: float = products.FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Detect likely past and ongoing stockouts of products a shop normally sells, and estimate the lost sales."""
    return products.detect_stockouts(
        read_valid_sales(spark, tables_dir, threshold), false_discovery_rate
    )


def price_changes(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Derive the price history per shop and product from sales."""
    return prices.detect_price_changes(read_valid_sales(spark, tables_dir, threshold))


def shop_price_index(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each shop's monthly price index relative to network prices for the same products."""
    return prices.compute_price_index_by_shop(
        read_valid_sales(spark, tables_dir, threshold)
    )


def price_inflation(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each company's month-on-month price index, to separate volume growth from price growth."""
    return prices.compute_inflation(
        read_valid_sales(spark, tables_dir, threshold), read_shops(spark, tables_dir)
    )


def price_elasticity(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Estimate each product's price elasticity of demand, to identify promotion candidates."""
    return prices.estimate_elasticity(read_valid_sales(spark, tables_dir, threshold))


def approx_product_reach(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Estimate the distinct shop count per product from stored monthly sketches, reusable for any period."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        read_valid_sales(spark, tables_dir, threshold)
    )
    return sketches.estimate_reach_by_period(
        Output.at(spark, output_dir).write_table(
            "product_reach_sketches", monthly_sketches
        )
    )


def approx_price_quantiles(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Estimate network-wide price quantiles per product and month."""
    return sketches.estimate_price_percentiles(
        read_valid_sales(spark, tables_dir, threshold)
    )


def approx_frequent_products(
    spark: SparkSession, tables_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Find the products that appear on more than 0.5% of a week's sales lines."""
    return sketches.find_frequent_products(
        read_valid_sales(spark, tables_dir, threshold)
    )
