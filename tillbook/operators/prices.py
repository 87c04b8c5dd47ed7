"""Selling price analysis: price changes, price indices, outliers and demand elasticity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import percent
from tillbook.operators.lines import is_dated, is_priced_sale, with_product
from tillbook.operators.registry import attribute_to_companies
from tillbook.plans.joins import skew_join
from tillbook.plans.windows import SlicedWindow
from tillbook.plans.workspace import write_scratch_table

_PRODUCT_MONTH_KEY = ["product", "month"]


def _compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_rows: int
) -> DataFrame:
    """Compute the exact `median` of each group with at least `min_rows` rows, using cumulative value counts."""
    value_window = SlicedWindow(group_cols, [value_col])
    value_counts = value_window.slice(df.groupBy(*group_cols, value_col).count())
    cumulative_count = F.col("rows")
    total_count = F.col("rows_all")
    return (
        value_window.running_sums(value_counts, rows=F.col("count"))
        .filter(
            (total_count >= min_rows)
            & (cumulative_count * 2 >= total_count)
            & ((cumulative_count - F.col("count")) * 2 <= total_count)
        )
        .groupBy(*group_cols)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )


def _is_price_outlier(factor: float) -> Column:
    price = F.col("unit_gross")
    median = F.col("median")
    return (price > factor * median) | (factor * price < median)


def find_price_outliers(
    sales: DataFrame, min_lines: int = 20, factor: float = 3
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's monthly median price."""
    price = F.col("unit_gross")
    median = F.col("median")
    lines = with_product(sales.filter(is_dated() & (price > 0))).withColumn(
        "month", month_of("sale_date")
    )
    # Write out the medians so Spark has size statistics and can broadcast them if small, avoiding a shuffle of the lines.
    medians = write_scratch_table(
        _compute_exact_medians(lines, _PRODUCT_MONTH_KEY, "unit_gross", min_lines),
        "median-prices",
    )
    return (
        skew_join(lines, medians, _PRODUCT_MONTH_KEY)
        .filter(_is_price_outlier(factor))
        .select(
            "shop_id",
            "product",
            "sale_date",
            "quantity",
            "unit_gross",
            median.alias("median_gross"),
        )
    )


def detect_price_changes(valid_lines: DataFrame) -> DataFrame:
    """Return the days on which a shop's modal price for a product differs from that of its previous sale day.

    The modal price is the one on the most lines that day, with ties broken by the highest price.
    """
    shop_product_window = Window.partitionBy("shop_id", "product").orderBy("sale_date")
    return (
        with_product(valid_lines.filter(is_dated() & is_priced_sale()))
        .groupBy("shop_id", "product", "sale_date", "unit_gross")
        .count()
        .repartition("shop_id", "product")
        .groupBy("shop_id", "product", "sale_date")
        .agg(F.max(F.struct("count", "unit_gross"))["unit_gross"].alias("unit_gross"))
        .withColumns(
            {
                "previous_date": F.lag("sale_date").over(shop_product_window),
                "previous_gross": F.lag("unit_gross").over(shop_product_window),
            }
        )
        .filter(F.col("unit_gross") != F.col("previous_gross"))
        .withColumn(
            "change_pct",
            percent(F.col("unit_gross") - F.col("previous_gross"), "previous_gross"),
        )
    )


def _aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum the unrounded amount `charged` and the `quantity` sold per shop, product and month."""
    return lines.groupBy(
        "shop_id", "product", month_of("sale_date").alias("month")
    ).agg(
        F.sum(F.col("unit_gross") * F.col("quantity")).alias("charged"),
        F.sum("quantity").alias("quantity"),
    )


def compute_price_index_by_shop(
    valid_lines: DataFrame, min_shops: int = 3
) -> DataFrame:
    """Compute a monthly price index per shop, where 100 is the same basket at network average prices."""
    by_shop = _aggregate_monthly_sales(
        with_product(valid_lines.filter(is_dated() & is_priced_sale()))
    )
    network_prices = (
        by_shop.groupBy(*_PRODUCT_MONTH_KEY)
        .agg(
            (F.sum("charged") / F.sum("quantity")).alias("network_price"),
            F.count("*").alias("shops"),
        )
        .filter(F.col("shops") >= min_shops)
    )
    total_at_network_prices = F.sum(F.col("network_price") * F.col("quantity"))
    return (
        skew_join(by_shop, network_prices, _PRODUCT_MONTH_KEY)
        .groupBy("shop_id", "month")
        .agg(
            F.count("*").alias("products"),
            (100 * F.sum("charged") / total_at_network_prices).alias("price_index"),
        )
    )


def compute_inflation(
    valid_lines: DataFrame, shops: DataFrame, outlier_factor: float = 3
) -> DataFrame:
    """Compute month-over-month price indices per company (previous month = 100).

    Only products sold by the same shop in both months are compared. `laspeyres` weights prices by the previous
    month's quantities and `paasche` by the current month's. Due to substitution bias, the former overstates
    inflation and the latter understates it; `fisher` is their geometric mean. Lines priced more than
    `outlier_factor` times above or below their product's median are excluded as data entry errors.
    """
    lines = with_product(valid_lines.filter(is_dated() & is_priced_sale()))
    medians = write_scratch_table(
        _compute_exact_medians(lines, ["product"], "unit_gross", min_rows=1),
        "median-prices",
    )
    inliers = skew_join(lines, medians, ["product"]).filter(
        ~_is_price_outlier(outlier_factor)
    )
    shop_product_window = Window.partitionBy("shop_id", "product").orderBy("month")
    current, previous = F.col("now"), F.col("before")
    basket_values = {
        "old_at_old": previous["charged"],
        "old_at_new": previous["quantity"] * current["charged"] / current["quantity"],
        "new_at_old": current["quantity"] * previous["charged"] / previous["quantity"],
        "new_at_new": current["charged"],
    }
    by_shop = (
        _aggregate_monthly_sales(inliers)
        .withColumn("now", F.struct("month", "charged", "quantity"))
        .withColumn("before", F.lag(current).over(shop_product_window))
        .filter(previous["month"] == F.add_months("month", -1))
        .groupBy("shop_id", "month")
        .agg(
            F.count("*").alias("prices"),
            *(F.sum(value).alias(name) for name, value in basket_values.items())
        )
    )
    return (
        attribute_to_companies(by_shop, shops)
        .groupBy("company", "month")
        .agg(
            F.sum("prices").alias("matched_prices"),
            percent(F.sum("old_at_new"), F.sum("old_at_old")).alias("laspeyres"),
            percent(F.sum("new_at_new"), F.sum("new_at_old")).alias("paasche"),
        )
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )


def estimate_elasticity(valid_lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product, using mergeable moments."""

    def snap_to_zero(col_name: str) -> Column:
        return (
            F.when(F.abs(col_name) <= 1e-12, 0.0)
            .otherwise(F.col(col_name))
            .alias(col_name)
        )

    log_quantity = F.log("quantity")
    log_price = F.log("unit_gross")
    has_variance = (F.min("unit_gross") < F.max("unit_gross")) & (
        F.min("quantity") < F.max("quantity")
    )
    return (
        with_product(valid_lines.filter(is_priced_sale()))
        .groupBy("product")
        .agg(
            F.count("*").alias("lines"),
            has_variance.alias("varies"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.regr_r2(log_quantity, log_price).alias("r_squared"),
        )
        .filter((F.col("lines") >= min_lines) & F.col("varies"))
        .select(
            "product",
            "lines",
            *map(snap_to_zero, ("elasticity", "intercept", "r_squared"))
        )
    )
