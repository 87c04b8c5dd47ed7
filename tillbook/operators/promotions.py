"""Compare promotions with actual shop sales and prices.

Sales lines are filtered to promoted products before the registry join, and are pre-aggregated by day and
price wherever the result does not need individual lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    format_amount,
    percent,
    round_half_even,
    sum_or_zero,
    to_cents,
)
from tillbook.operators.lines import (
    is_dated,
    is_priced_sale,
    with_barcode_key,
    with_product,
)
from tillbook.operators.registry import attach_company, attribute_to_companies
from tillbook.plans.joins import skew_join
from tillbook.plans.repeats import REPEAT_COUNT_COLUMN, expand_repeats
from tillbook.plans.workspace import materialize, write_scratch_table
from tillbook.schemas import PROMOTION_SCHEMA

_PRODUCT_KEY = ["company", "promo_ean"]
_PERIOD_KEY = [*_PRODUCT_KEY, "valid_from", "valid_to"]
_OFFER_KEY = [*_PERIOD_KEY, "shelf_gross"]


def is_in_period() -> Column:
    """Return whether `sale_date` is between `valid_from` and `valid_to`, inclusive."""
    return F.col("sale_date").between(F.col("valid_from"), F.col("valid_to"))


def get_promotion_periods(promotions: DataFrame) -> DataFrame:
    """Return distinct periods per company and product, excluding rows with null keys or reversed dates."""
    return (
        promotions.select(*_PERIOD_KEY)
        .dropna()
        .filter(F.col("valid_from") <= F.col("valid_to"))
        .distinct()
    )


def _get_distinct_offers(promotions: DataFrame) -> DataFrame:
    return promotions.select(*_OFFER_KEY).dropna().distinct()


def _get_valid_offers(promotions: DataFrame) -> DataFrame:
    return _get_distinct_offers(promotions).filter(
        F.col("valid_from") <= F.col("valid_to")
    )


def _filter_promoted_lines(valid: DataFrame, promotions: DataFrame) -> DataFrame:
    """Filter lines to products promoted by any company, adding the barcode key as `promo_ean`."""
    promoted_products = promotions.select("promo_ean").distinct()
    return skew_join(
        with_product(valid, "promo_ean"), promoted_products, ["promo_ean"], "left_semi"
    )


def mark_promoted(valid: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add `promo_ean` to every line: the barcode key if any company promotes the product, otherwise null.

    Grouping by this column aggregates promoted and non-promoted products in a single pass.
    """
    promoted_products = promotions.select(
        F.col("promo_ean").alias("product"), "promo_ean"
    ).distinct()
    return skew_join(with_barcode_key(valid), promoted_products, ["product"], "left")


def _count_lines_by_price(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Count `lines` per company, shop, promoted product, day and price."""
    by_price = _filter_promoted_lines(valid, promotions).groupBy(
        "shop_id", "promo_ean", "sale_date", "unit_gross"
    )
    return attribute_to_companies(
        by_price.agg(F.count("*").alias("lines")), shops, ["lines"]
    )


def build_sales_summary(
    valid: DataFrame, promotions: DataFrame, counts: Column | bool = True
) -> DataFrame:
    """Count `lines` per shop, promoted product, day and price in one pass and write them to a scratch table.

    Non-promoted lines and lines that fail the `counts` predicate get a null `promo_ean`, so the summary includes
    every shop with a valid line. Counts are computed per partition, so a key may appear in multiple rows.
    """
    is_included = F.col("promo_ean").isNotNull() & counts
    detail_cols = (
        F.when(is_included, F.col(name)).alias(name)
        for name in ("promo_ean", "sale_date", "unit_gross")
    )
    marked = mark_promoted(valid, promotions).select(
        "shop_id", *detail_cols, F.spark_partition_id().alias("task")
    )
    return write_scratch_table(
        marked.groupBy(*marked.columns).agg(F.count("*").alias("lines")).drop("task"),
        "promoted-lines",
    )


def _get_selling_shops(valid: DataFrame, shops: DataFrame) -> DataFrame:
    return attribute_to_companies(valid.select("shop_id").distinct(), shops)


def get_shop_promotions(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Join every shop that has a valid line to its company's promotions."""
    return skew_join(_get_selling_shops(valid, shops), promotions, ["company"]).select(
        *PROMOTION_SCHEMA.names, "shop_id"
    )


def _find_unsold_promotions(
    selling_shops: DataFrame, promotions: DataFrame, sales: DataFrame, key: Column
) -> DataFrame:
    """Pair each shop with the promotions of its company whose `key` is absent from the shop's `sales`.

    Sold keys are collected into one set per shop, bounded by the number of promotions regardless of sales volume.
    Shop-promotion pairs can then be filtered within each partition, without a shuffle.
    """
    sold_keys = sales.groupBy("shop_id").agg(F.collect_set(key).alias("sold_keys"))
    selling_shops = materialize(
        selling_shops.join(sold_keys, "shop_id", "left").hint("rebalance")
    )
    is_sold = F.coalesce(F.array_contains("sold_keys", key), F.lit(False))
    return (
        skew_join(selling_shops, promotions, ["company"])
        .filter(~is_sold)
        .drop("sold_keys")
    )


def coverage(
    valid: DataFrame,
    shops: DataFrame,
    promotions: DataFrame,
    within_period: bool = False,
    summary: DataFrame | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return each shop's lines for every product its company promotes, or one row with `sold` false if it has none.

    Sales on any date count unless `within_period` is set. Sold and unsold rows are built separately,
    because an outer join from promotions to lines could not split the skewed partition of a very large shop.
    Pass `summary` to reuse the output of `build_sales_summary` for the same lines and promotions.
    If `counted` is set, rows keep a repeat count, which is cheaper to publish than expanding them; see `plans.repeats`.
    """
    summary = build_sales_summary(valid, promotions) if summary is None else summary
    selling_shops = _get_selling_shops(summary, shops)
    sold = skew_join(attach_company(summary, shops), promotions, _PRODUCT_KEY)
    if within_period:
        sold = sold.filter(is_in_period())
        unsold = _find_unsold_promotions(
            selling_shops,
            promotions,
            sold,
            F.struct("promo_ean", "valid_from", "valid_to"),
        )
    else:
        unsold = _find_unsold_promotions(
            selling_shops, promotions, summary, F.col("promo_ean")
        )
    result = sold.withColumn("sold", F.lit(True)).unionByName(
        unsold.withColumns({"sold": F.lit(False), "lines": F.lit(1)}),
        allowMissingColumns=True,
    )
    price = round_half_even("unit_gross").alias("unit_gross")
    result = result.select(
        *PROMOTION_SCHEMA.names,
        "shop_id",
        price,
        "sale_date",
        "sold",
        F.col("lines").alias(REPEAT_COUNT_COLUMN),
    )
    return result if counted else expand_repeats(result)


def format_coverage_as_text(coverage_df: DataFrame, null_marker: str) -> DataFrame:
    """Format `coverage` output as strings, with `null_marker` for nulls. `report_shop_id` identifies each row's shop."""
    string_cols = {
        name: F.col(name).cast("string")
        for name in coverage_df.columns
        if name not in ("sold", REPEAT_COUNT_COLUMN)
    }
    string_cols |= {name: format_amount(name) for name in ("shelf_gross", "unit_gross")}
    string_cols["shop_id"] = F.when(F.col("sold"), string_cols["shop_id"])
    filled_cols = {
        name: F.coalesce(column, F.lit(null_marker))
        for name, column in string_cols.items()
    }
    return (
        coverage_df.select(F.col("shop_id").alias("report_shop_id"), "*")
        .withColumns(filled_cols)
        .drop("sold")
    )


def price_compliance(
    valid: DataFrame,
    shops: DataFrame,
    promotions: DataFrame,
    tolerance_cents: int = 0,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Count lines sold at, below and above the shelf price during each distinct promotion, per shop.

    A price within `tolerance_cents` of the shelf price is treated as equal to it. See `coverage` for `summary`.
    """
    summary = build_sales_summary(valid, promotions) if summary is None else summary
    diff_cents = to_cents("unit_gross") - to_cents("shelf_gross")
    price_buckets = {
        "lines_at": F.abs(diff_cents) <= tolerance_cents,
        "lines_below": diff_cents < -tolerance_cents,
        "lines_above": diff_cents > tolerance_cents,
    }
    counts = (
        skew_join(
            attribute_to_companies(summary, shops, ["lines"]),
            _get_distinct_offers(promotions),
            _PRODUCT_KEY,
        )
        .filter(is_in_period())
        .groupBy(*_OFFER_KEY, "shop_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("lines"))).alias(name)
                for name, condition in price_buckets.items()
            )
        )
    )
    compliant_lines = F.col("lines_at") + F.col("lines_below")
    return (
        get_shop_promotions(summary, shops, promotions.distinct())
        .join(counts, [*_OFFER_KEY, "shop_id"], "left")
        .select(
            *PROMOTION_SCHEMA.names,
            "shop_id",
            *(F.zeroifnull(name).alias(name) for name in price_buckets),
        )
        .withColumn(
            "kept_share",
            F.try_divide(compliant_lines, compliant_lines + F.col("lines_above")),
        )
    )


def shop_scorecard(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame
) -> DataFrame:
    """For each shop, count its company's offers, those it sold, and those it sold without exceeding the shelf price."""
    offers = _get_distinct_offers(promotions)
    summary = build_sales_summary(
        valid, offers, counts=(F.col("quantity") > 0) & F.col("unit_gross").isNotNull()
    )
    shop_compliance = (
        skew_join(attribute_to_companies(summary, shops), offers, _PRODUCT_KEY)
        .filter(is_in_period())
        .groupBy(*_OFFER_KEY, "shop_id")
        .agg(
            F.bool_and(
                round_half_even("unit_gross") <= round_half_even("shelf_gross")
            ).alias("kept")
        )
        .groupBy("company", "shop_id")
        .agg(F.count("*").alias("offers_sold"), F.count_if("kept").alias("offers_kept"))
    )
    offer_counts = offers.groupBy("company").agg(F.count("*").alias("offers"))
    counts = [
        F.zeroifnull(name).alias(name)
        for name in ("offers", "offers_sold", "offers_kept")
    ]
    return (
        skew_join(_get_selling_shops(summary, shops), offer_counts, ["company"], "left")
        .join(shop_compliance, ["company", "shop_id"], "left")
        .select("company", "shop_id", *counts)
        .withColumn("kept_share", F.try_divide("offers_kept", "offers_sold"))
    )


def build_effective_prices(promotions: DataFrame) -> DataFrame:
    """Split overlapping promotions into non-overlapping periods per company and product.

    Each period has the count of distinct effective shelf `prices` and their minimum and maximum. Periods are split
    only where a promotion starts or ends, so an open-ended promotion costs no more to process than a short one.
    """
    offers = _get_valid_offers(promotions)
    boundary_dates = F.array("valid_from", F.date_add("valid_to", 1))
    boundaries = offers.select(
        *_PRODUCT_KEY, F.explode(boundary_dates).alias("day")
    ).distinct()
    period_end = F.date_sub(
        F.lead("day").over(Window.partitionBy(*_PRODUCT_KEY).orderBy("day")), 1
    )
    return (
        boundaries.withColumn("until", period_end)
        .join(offers, _PRODUCT_KEY)
        .filter(F.col("day").between(F.col("valid_from"), F.col("valid_to")))
        .groupBy(
            *_PRODUCT_KEY,
            F.col("day").alias("valid_from"),
            F.col("until").alias("valid_to"),
        )
        .agg(
            F.count_distinct("shelf_gross").cast("int").alias("prices"),
            F.min("shelf_gross").alias("lowest_gross"),
            F.max("shelf_gross").alias("highest_gross"),
        )
    )


def find_price_conflicts(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Find days on which a company promotes a product at multiple prices, with the number of `lines` sold."""
    conflict_days = (
        build_effective_prices(promotions)
        .filter(F.col("prices") > 1)
        .withColumn("day", F.explode(F.sequence("valid_from", "valid_to")))
    )
    daily_counts = (
        _count_lines_by_price(valid, shops, promotions)
        .groupBy(*_PRODUCT_KEY, F.col("sale_date").alias("day"))
        .agg(F.sum("lines").alias("lines"))
    )
    return conflict_days.join(daily_counts, [*_PRODUCT_KEY, "day"], "left").select(
        *_PRODUCT_KEY,
        "day",
        "prices",
        "lowest_gross",
        "highest_gross",
        F.zeroifnull("lines").alias("lines"),
    )


def find_price_breaches(
    valid: DataFrame, shops: DataFrame, effective_prices: DataFrame
) -> DataFrame:
    """Find lines sold above the lowest shelf price from `build_effective_prices`. Also supports streaming input."""
    lines = attach_company(
        _filter_promoted_lines(valid.filter(F.col("quantity") > 0), effective_prices),
        shops,
    )
    return (
        skew_join(lines, effective_prices, _PRODUCT_KEY)
        .filter(is_in_period())
        .select(
            "company",
            "shop_id",
            "promo_ean",
            "sale_date",
            "quantity",
            round_half_even("unit_gross").alias("unit_gross"),
            round_half_even("lowest_gross").alias("shelf_gross"),
        )
        .filter(F.col("unit_gross") > F.col("shelf_gross"))
    )


def compute_uplift(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame, baseline_days: int = 14
) -> DataFrame:
    """Compute the quantity sold per trading day during each promotion, relative to the preceding `baseline_days`."""
    periods = get_promotion_periods(promotions)
    by_shop = (
        mark_promoted(valid.filter(is_dated()), periods)
        .groupBy("shop_id", "promo_ean", "sale_date")
        .agg(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("quantity"))
    )
    daily = materialize(
        attribute_to_companies(by_shop, shops, ["quantity"])
        .groupBy(*_PRODUCT_KEY, "sale_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    period_filters = {
        "promo": is_in_period(),
        "base": F.datediff("valid_from", "sale_date").between(1, baseline_days),
    }
    daily_rates = {
        period: F.try_divide(f"{period}_quantity", f"{period}_days")
        for period in period_filters
    }
    return (
        periods.join(daily.select("company", "sale_date").distinct(), "company", "left")
        .join(daily, [*_PRODUCT_KEY, "sale_date"], "left")
        .groupBy(*_PERIOD_KEY)
        .agg(
            *(
                sum_or_zero(F.when(condition, F.col("quantity"))).alias(
                    f"{period}_quantity"
                )
                for period, condition in period_filters.items()
            ),
            *(
                F.count_if(condition).cast("int").alias(f"{period}_days")
                for period, condition in period_filters.items()
            ),
        )
        .withColumn("uplift", F.try_divide(daily_rates["promo"], daily_rates["base"]))
    )


def compute_discount_depth(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each offer's lowest shelf price with each shop's lowest price in the preceding `lookback_days`."""
    offer_start_key = [*_PRODUCT_KEY, "valid_from"]
    offers = (
        promotions.dropna(subset=[*offer_start_key, "shelf_gross"])
        .groupBy(*offer_start_key)
        .agg(F.min("shelf_gross").alias("shelf_gross"))
    )
    return (
        skew_join(
            _count_lines_by_price(valid.filter(is_priced_sale()), shops, promotions),
            offers,
            _PRODUCT_KEY,
        )
        .filter(F.datediff("valid_from", "sale_date").between(1, lookback_days))
        .groupBy(*offer_start_key, "shop_id", "shelf_gross")
        .agg(F.min("unit_gross").alias("prior_gross"))
        .withColumn(
            "discount_pct",
            percent(F.col("prior_gross") - F.col("shelf_gross"), "prior_gross"),
        )
    )


def find_overruns(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame, lookahead_days: int = 14
) -> DataFrame:
    """Find shops that still charged an offer's exact shelf price in the `lookahead_days` after it ended.

    An overrun only applies if the shop lowered its price for the offer, so most of its pre-offer lines must be
    priced above the shelf price. Days on which the company runs another promotion for the product are excluded.
    """
    post_offer_days = (
        _get_valid_offers(promotions)
        .withColumn("days_over", F.explode(F.sequence(F.lit(1), F.lit(lookahead_days))))
        .withColumn("sale_date", F.date_add("valid_to", F.col("days_over")))
    )
    join_keys = [*_PRODUCT_KEY, "sale_date"]
    other_promo_days = (
        post_offer_days.select(*join_keys)
        .join(_get_valid_offers(promotions), _PRODUCT_KEY)
        .filter(is_in_period())
    )
    prices = write_scratch_table(
        _count_lines_by_price(valid.filter(is_priced_sale()), shops, promotions),
        "prices-charged",
    )
    diff_cents = to_cents("unit_gross") - to_cents("shelf_gross")
    discounted_offers = (
        skew_join(prices, _get_valid_offers(promotions), _PRODUCT_KEY)
        .filter(F.col("sale_date") < F.col("valid_from"))
        .groupBy(*_OFFER_KEY, "shop_id")
        .agg(
            (2 * F.sum(F.when(diff_cents > 0, F.col("lines"))) > F.sum("lines")).alias(
                "was_dearer"
            )
        )
        .filter("was_dearer")
    )
    return (
        skew_join(
            prices,
            post_offer_days.join(other_promo_days, join_keys, "left_anti"),
            join_keys,
        )
        .filter(diff_cents == 0)
        .groupBy(*_OFFER_KEY, "shop_id")
        .agg(F.sum("lines").alias("lines"), F.max("days_over").alias("days_over"))
        .join(discounted_offers, [*_OFFER_KEY, "shop_id"], "left_semi")
    )
