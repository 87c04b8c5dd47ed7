"""Product sales analysis. Products are keyed by numeric barcode; lines without one are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import from_cents, margin_percent, percent, sum_or_zero
from tillbook.operators.lines import is_dated, with_product
from tillbook.operators.registry import attribute_to_companies
from tillbook.operators.turnover import (
    CENTS_COLUMNS,
    convert_cents_to_currency,
    sum_columns,
)
from tillbook.plans.joins import skew_join
from tillbook.plans.windows import SlicedWindow, top_k
from tillbook.plans.workspace import materialize

# The expected proportion of reported stockouts that are false positives.
FALSE_DISCOVERY_RATE = 0.05


def _sum_net_by_shop_and_product(valid_lines: DataFrame) -> DataFrame:
    return (
        with_product(valid_lines)
        .groupBy("shop_id", "product")
        .agg(*sum_columns("net_cents"))
    )


def aggregate_sales_by_product(valid_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate volume, turnover, margin and the number of selling shops per company, month and product."""
    sum_cols = ["sold_quantity", *CENTS_COLUMNS]
    by_shop = (
        with_product(valid_lines.filter(is_dated()))
        .withColumn("sold_quantity", F.when(F.col("quantity") > 0, F.col("quantity")))
        .groupBy("shop_id", month_of("sale_date").alias("month"), "product")
        .agg(F.count("*").alias("lines"), *sum_columns(*sum_cols))
    )
    totals = (
        attribute_to_companies(by_shop, shops, ["lines", *sum_cols])
        .groupBy("company", "month", "product")
        .agg(
            *sum_columns("lines"), F.count("*").alias("shops"), *sum_columns(*sum_cols)
        )
    )
    return convert_cents_to_currency(totals).withColumn(
        "margin_pct", margin_percent("gross_total", "cost_total")
    )


def rank_best_sellers(valid_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each shop's `top_n` products by net sales, with their share of the shop's total product sales."""
    products = _sum_net_by_shop_and_product(valid_lines)
    shop_totals = products.groupBy("shop_id").agg(
        F.sum("net_cents").alias("shop_cents")
    )
    top_products = top_k(products, ["shop_id"], [F.desc("net_cents"), "product"], top_n)
    return top_products.join(shop_totals, "shop_id").select(
        "shop_id",
        "rank",
        "product",
        from_cents("net_cents").alias("net_total"),
        percent(from_cents("net_cents"), from_cents("shop_cents")).alias("share_pct"),
    )


def assign_abc_classes(
    valid_lines: DataFrame, shops: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Assign ABC classes to each company's products in descending order of net sales.

    Products are 'A' until their cumulative share reaches `a_pct`, 'B' until `b_pct`, and 'C' after that.
    """
    products = (
        attribute_to_companies(
            _sum_net_by_shop_and_product(valid_lines), shops, ["net_cents"]
        )
        .groupBy("company", "product")
        .agg(*sum_columns("net_cents"))
        .filter(F.col("net_cents") > 0)
    )
    sales_window = SlicedWindow(["company"], [F.desc("net_cents"), "product"])
    ranked = sales_window.running_sums(
        sales_window.slice(products), rank=F.lit(1), net=F.col("net_cents")
    )
    # Use integer arithmetic so that a product exactly on a class boundary is classified correctly.
    preceding_net_scaled = (F.col("net") - F.col("net_cents")).cast(
        "decimal(34, 0)"
    ) * 100
    company_net = F.col("net_all").cast("decimal(34, 0)")
    return ranked.select(
        "company",
        "product",
        from_cents("net_cents").alias("net_total"),
        "rank",
        (F.col("net") / F.col("net_all")).alias("cumulative_share"),
        F.when(preceding_net_scaled < company_net * a_pct, "A")
        .when(preceding_net_scaled < company_net * b_pct, "B")
        .otherwise("C")
        .alias("abc"),
    )


def find_below_cost_sales(valid_lines: DataFrame) -> DataFrame:
    """Aggregate below-cost sales and the resulting `loss` per shop and product."""
    below_cost_lines = valid_lines.filter(
        (F.col("quantity") > 0) & (F.col("net_cents") < F.col("cost_cents"))
    )
    return (
        with_product(below_cost_lines)
        .groupBy("shop_id", "product")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            from_cents(sum_or_zero(F.col("cost_cents") - F.col("net_cents"))).alias(
                "loss"
            ),
            F.max("sale_date").alias("last_day"),
        )
    )


def find_missing_staples(valid_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Find the staples each shop does not sell: products sold by more than half of its company's selling shops.

    Most shops sell each staple, so joining shops to staples yields fewer than twice the input rows.
    """
    shop_products = (
        with_product(valid_lines.filter(F.col("quantity") > 0))
        .select("shop_id", "product")
        .distinct()
    )
    assortments = materialize(attribute_to_companies(shop_products, shops))
    sellers = assortments.select("company", "shop_id").distinct()
    product_shop_counts = assortments.groupBy("company", "product").agg(
        F.count("*").alias("selling_shops")
    )
    staples = skew_join(
        product_shop_counts,
        sellers.groupBy("company").agg(F.count("*").alias("sellers")),
        ["company"],
    ).filter(F.col("selling_shops") * 2 > F.col("sellers"))
    return (
        skew_join(sellers, staples, ["company"])
        .join(assortments, ["company", "shop_id", "product"], "left_anti")
        .withColumn("reach", F.col("selling_shops") / F.col("sellers"))
        .select("company", "shop_id", "product", "selling_shops", "reach")
    )


def detect_stockouts(
    valid_lines: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Detect statistically significant gaps in a shop's sales of a product. `back_on` is null for ongoing gaps.

    Gaps are measured in the shop's own trading days. `chance` is the gap's p-value, assuming the product's sale
    days are randomly distributed over those days. Each sale day starts a gap to test, so the p-value cutoff is
    corrected for multiple testing with the Benjamini-Hochberg procedure. `lost_net` estimates lost sales from
    the product's average net sales on the other trading days.
    """
    daily_sales = materialize(
        with_product(valid_lines.filter(is_dated() & (F.col("quantity") > 0)))
        .groupBy("shop_id", "product", "sale_date")
        .agg(*sum_columns("net_cents"))
    )
    shop_window = Window.partitionBy("shop_id")
    shop_product_window = Window.partitionBy("shop_id", "product")
    calendar_cols = {
        "day_no": F.row_number().over(shop_window.orderBy("sale_date")),
        "trading_days": F.count("*").over(shop_window),
    }
    calendar = (
        daily_sales.select("shop_id", "sale_date").distinct().withColumns(calendar_cols)
    )
    trading_days = F.col("trading_days")
    missed_days = F.col("missed_days")
    days_sold = F.col("days_sold")
    next_day_no = F.coalesce(
        F.lead("day_no").over(shop_product_window.orderBy("sale_date")),
        trading_days + 1,
    )
    # Hypergeometric probability of no sale day in the gap. It is symmetric in the two counts, so iterate over the smaller.
    min_days = F.least(missed_days, days_sold)
    max_days = F.greatest(missed_days, days_sold)
    p_value = F.aggregate(
        F.sequence(F.lit(0), min_days - 1),
        F.lit(1.0),
        lambda acc, i: acc * (trading_days - max_days - i) / (trading_days - i),
    )
    gaps = materialize(
        skew_join(daily_sales, calendar, ["shop_id", "sale_date"])
        .withColumns(
            {
                "back_on": F.lead("sale_date").over(
                    shop_product_window.orderBy("sale_date")
                ),
                "missed_days": (next_day_no - F.col("day_no") - 1).cast("int"),
                "days_sold": F.count("*").over(shop_product_window),
                "item_cents": F.sum("net_cents").over(shop_product_window),
            }
        )
        .filter((missed_days > 0) & (p_value <= false_discovery_rate))
        .select(
            "shop_id",
            "product",
            F.col("sale_date").alias("last_sold"),
            "back_on",
            "missed_days",
            p_value.alias("chance"),
            (
                from_cents("item_cents") / (trading_days - missed_days) * missed_days
            ).alias("lost_net"),
        )
    )
    p_value_window = SlicedWindow(["family"], ["chance"])
    p_value_counts = p_value_window.slice(
        gaps.groupBy(F.lit("pauses").alias("family"), "chance").count()
    )
    ranked = p_value_window.running_sums(p_value_counts, rank=F.col("count"))
    significant = ranked.filter(
        F.col("chance") * daily_sales.count() <= false_discovery_rate * F.col("rank")
    )
    return gaps.filter(F.col("chance") <= significant.agg(F.max("chance")).scalar())
