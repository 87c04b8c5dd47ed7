"""Shop rankings within each company. Ties are always broken by ascending shop ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import from_cents, percent
from tillbook.operators.lines import is_dated
from tillbook.operators.registry import attribute_to_companies
from tillbook.operators.turnover import (
    convert_cents_to_currency,
    shop_days,
    sum_columns,
)
from tillbook.plans.windows import SlicedWindow, top_k

DEFAULT_TOP_K = 10


def _sum_net_by_shop(
    valid: DataFrame, shops: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    totals = (
        valid.filter(is_dated())
        .groupBy("shop_id", *extra_group_cols)
        .agg(*sum_columns("net_cents"))
    )
    return attribute_to_companies(totals, shops, ["net_cents"])


def _sum_net_by_shop_and_month(valid: DataFrame, shops: DataFrame) -> DataFrame:
    return _sum_net_by_shop(
        valid.withColumn("month", month_of("sale_date")), shops, ["month"]
    )


def _select_top_and_bottom(
    totals: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    totals_by_side = totals.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    sort_key = F.when(F.col("side") == "top", -F.col("net_cents")).otherwise(
        F.col("net_cents")
    )
    return convert_cents_to_currency(
        top_k(totals_by_side, [*group_cols, "side"], [sort_key, "shop_id"], k)
    )


def rank_top_and_bottom_shops(
    valid: DataFrame, shops: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each company's 'top' and 'bottom' `k` shops by net sales. `is_extreme` flags all those tied for rank 1."""
    extreme_total = F.first("net_total").over(
        Window.partitionBy("company", "side").orderBy("rank")
    )
    return _select_top_and_bottom(
        _sum_net_by_shop(valid, shops), ["company"], k
    ).select(
        "company",
        "shop_id",
        "net_total",
        "side",
        "rank",
        (F.col("net_total") == extreme_total).alias("is_extreme"),
    )


def rank_top_and_bottom_shops_by_month(
    valid: DataFrame, shops: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each company's 'top' and 'bottom' `k` shops per calendar month."""
    ranked = _select_top_and_bottom(
        _sum_net_by_shop_and_month(valid, shops), ["company", "month"], k
    )
    return ranked.select("company", "month", "side", "rank", "shop_id", "net_total")


def rank_all_shops(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Return each shop's net sales, trading days, rank and share of sales within its company."""
    totals = (
        shop_days(valid)
        .groupBy("shop_id")
        .agg(*sum_columns("net_cents"), F.count("*").alias("days"))
    )
    rank_window = SlicedWindow(["company"], [F.desc("net_cents"), "shop_id"])
    sliced_totals = rank_window.slice(
        attribute_to_companies(totals, shops, ["net_cents"])
    )
    return rank_window.running_sums(
        sliced_totals, rank=F.lit(1), net=F.col("net_cents")
    ).select(
        "company",
        "shop_id",
        from_cents("net_cents").alias("net_total"),
        "days",
        F.col("rank").cast("int"),
        percent(from_cents("net_cents"), from_cents("net_all")).alias("share_pct"),
    )


def compute_monthly_rank_changes(valid: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute each shop's monthly `rank` within its company and the month-over-month change.

    `places_gained` is null if the shop was not ranked in the previous calendar month.
    """
    rank_window = SlicedWindow(["company", "month"], [F.desc("net_cents"), "shop_id"])
    ranked = rank_window.running_sums(
        rank_window.slice(_sum_net_by_shop_and_month(valid, shops)), rank=F.lit(1)
    )
    shop_window = Window.partitionBy("company", "shop_id").orderBy("month")
    previous_rank = F.when(
        F.lag("month").over(shop_window) == F.add_months("month", -1),
        F.lag("rank").over(shop_window),
    )
    return ranked.select(
        "company",
        "month",
        "shop_id",
        from_cents("net_cents").alias("net_total"),
        "rank",
        F.col("rank_all").alias("ranked_shops"),
        (previous_rank - F.col("rank")).alias("places_gained"),
    )
