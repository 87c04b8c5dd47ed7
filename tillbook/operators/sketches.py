"""Approximate aggregations using sketches: fixed-size summaries built per task and merged by Spark.

Raw sales lines are never shuffled, so a hot product with a third of all lines costs no more than any other.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of, truncate_to_week
from tillbook.operators.lines import is_dated, with_product

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches use only a few bytes.
_REGISTER_BITS = 14
# A quantile's rank error is at most the line count divided by this value.
_QUANTILE_ACCURACY = 1000


def build_monthly_reach_sketches(valid: DataFrame) -> DataFrame:
    """Count `lines` sold and build a HyperLogLog `sketch` of the selling shops per product and month."""
    return (
        with_product(valid.filter(is_dated() & (F.col("quantity") > 0)))
        .groupBy("product", month_of("sale_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("shop_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches into total `lines` and estimated distinct `shops` per product."""
    return sketches.groupBy("product").agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shops"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each product's reach per month (`period` is yyyy-MM) and overall (`period` is 'all')."""
    monthly = sketches.select(
        "product",
        F.date_format("month", "yyyy-MM").alias("period"),
        "lines",
        F.hll_sketch_estimate("sketch").alias("shops"),
    )
    return monthly.unionByName(
        estimate_reach(sketches).withColumn("period", F.lit("all"))
    )


def estimate_price_percentiles(valid: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of prices charged per product and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = F.percentile_approx(
        "unit_gross", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_product(valid.filter(is_dated() & (F.col("unit_gross") > 0)))
        .groupBy("product", month_of("sale_date").alias("month"))
        .agg(F.count("*").alias("lines"), percentiles.alias("band"))
        .select(
            "product",
            "month",
            "lines",
            *(F.col("band")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def find_frequent_products(valid: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products that account for more than `min_share` of each week's lines, with estimated `lines`.

    The sketch tracks enough counters to bound the error at `min_share / 10`. There are no false
    negatives, and no product with a share below 80% of `min_share` is returned.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    top_products = F.call_function(
        "approx_top_k",
        F.col("product"),
        F.lit(math.ceil(1 / (threshold - max_error))),
        F.lit(math.ceil(4 / max_error)),
    )
    return (
        with_product(valid.filter(is_dated()))
        .groupBy(truncate_to_week("sale_date").alias("week"))
        .agg(F.count("*").alias("week_lines"), top_products.alias("leaders"))
        .select("week", F.inline("leaders").alias("product", "lines"), "week_lines")
        .filter(F.col("lines") > threshold * F.col("week_lines"))
    )
