"""Estimate the incremental sales and margin caused by each promotion.

* *Baseline.* A company's control sales are the units it sells of products that are never promoted. They measure
  daily demand and capture trend, weekday seasonality and missing shop reports. A product's baseline is based on
  its ratio to control sales, estimated from the days on which the company does not promote it.
* *Overlap.* When promotions of the same product overlap, that day's sales are split equally among them.
* *Displacement.* Control sales drop on days with strong promotional uplift (cannibalization). A single slope, fitted
  across all shops after removing trend and weekday effects, gives the units displaced per extra promoted unit. A
  precise estimate needs hundreds of shops, so it is reported with a confidence interval and a reliability flag.

Sales lines are scanned once. Baselines are computed from a small panel of companies, promoted products and days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, round_half_even, sum_or_zero
from tillbook.operators.lines import is_dated, is_priced_sale
from tillbook.operators.promotions import (
    is_in_period,
    mark_promoted,
    get_promotion_periods,
)
from tillbook.operators.registry import attribute_to_companies
from tillbook.operators.turnover import sum_columns
from tillbook.plans.joins import skew_join
from tillbook.plans.workspace import materialize, write_scratch_table

_PRODUCT_KEY = ["company", "promo_ean"]
_PROMOTION_KEY = [*_PRODUCT_KEY, "valid_from", "valid_to"]
_DAY_KEY = ["company", "sale_date"]
_MEASURES = ["quantity", "net", "margin"]
# Weight of the prior, in days, when shrinking a company's baseline ratio towards the network ratio.
_PRIOR_DAYS = 3
# Z-score for a 95% confidence interval. Displacement is reliable if the margin of error is at most 0.25.
_CONFIDENCE_Z_SCORE = 1.96
_RELIABILITY_TOLERANCE = 0.25


def estimate_incremental_effects(
    valid: DataFrame, shops: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return actual and incremental sales, with one row per distinct company, product and period.

    `extra_*` is the promoted product's uplift over its baseline, `displaced_*` is the loss on other products,
    and `incremental_*` is the difference. Margin is net sales minus cost, over lines that have both. The
    estimates are null if the promotion has no trading day or its product has no unpromoted day.

    `displacement` is the network-wide slope, with a 95% confidence interval from `displacement_low` to
    `displacement_high`. If `displacement_reliable` is false, it is inconclusive and only `extra_*` should be used.
    """
    periods = get_promotion_periods(promotions)
    shop_sales = write_scratch_table(
        _aggregate_sales_by_shop(valid, shops, periods), "promoted-sales"
    )
    promoted_days = write_scratch_table(
        _with_baselines(_build_panel(shop_sales, periods)).filter(F.col("running") > 0),
        "promoted-days",
    )
    intensity = F.greatest(
        F.col("quantity") - F.col("baseline_quantity"), F.lit(0)
    ) / F.col("control")
    displaced_share = F.when(
        F.isnotnull("baseline_quantity"), F.col("slope.displacement") * intensity
    )
    # Without the promotion, control sales and therefore the baseline would have been higher by the displaced share.
    baselines = {
        name: F.col(f"baseline_{name}") * (1 + F.col("taken")) for name in _MEASURES
    }
    effect_cents = {}
    for name in ("net", "margin"):
        uplift = F.rint(F.col(name) - baselines[name])
        displaced = F.rint(F.col("taken") * F.col(f"other_{name}"))
        effect_cents |= {
            f"extra_{name}": uplift,
            f"displaced_{name}": displaced,
            f"incremental_{name}": uplift - displaced,
        }
    totals = periods.join(
        _aggregate_by_promotion(promoted_days, periods), _PROMOTION_KEY, "left"
    )
    totals = totals.withColumn(
        "slope", _estimate_displacement_rate(shop_sales, promoted_days)
    ).withColumn("taken", displaced_share)
    return totals.select(
        *_PROMOTION_KEY,
        F.zeroifnull("days").cast("int").alias("days"),
        F.zeroifnull("shared_days").cast("int").alias("shared_days"),
        F.zeroifnull("quantity").alias("quantity"),
        baselines["quantity"].alias("baseline_quantity"),
        (F.col("quantity") - baselines["quantity"]).alias("extra_quantity"),
        *(
            round_half_even(from_cents(cents)).alias(name)
            for name, cents in effect_cents.items()
        ),
        "slope.*",
    )


def _aggregate_sales_by_shop(
    valid: DataFrame, shops: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sum the measures by company, shop, day and promoted product. Rows with a null `promo_ean` are control sales."""
    marked_lines = mark_promoted(
        valid.filter(is_dated() & is_priced_sale()), periods
    ).withColumns(
        {"net": F.col("net_cents"), "margin": F.col("net_cents") - F.col("cost_cents")}
    )
    return attribute_to_companies(
        marked_lines.groupBy("shop_id", "sale_date", "promo_ean").agg(
            *sum_columns(*_MEASURES)
        ),
        shops,
    )


def _sum_control_quantity() -> Column:
    return sum_or_zero(F.when(F.col("promo_ean").isNull(), F.col("quantity"))).alias(
        "control"
    )


def _build_panel(shop_sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Build one row per company, promoted product and trading day. `running` counts the active promotions."""
    product_sales = materialize(
        shop_sales.groupBy(*_DAY_KEY, "promo_ean").agg(*sum_columns(*_MEASURES))
    )
    daily_totals = product_sales.groupBy(*_DAY_KEY).agg(
        _sum_control_quantity(),
        F.sum("net").alias("day_net"),
        F.sum("margin").alias("day_margin"),
    )
    return (
        periods.join(daily_totals.filter(F.col("control") > 0), "company")
        .groupBy("promo_ean", *daily_totals.columns)
        .agg(F.count_if(is_in_period()).alias("running"))
        .join(product_sales, [*_DAY_KEY, "promo_ean"], "left")
        .fillna(0, _MEASURES)
    )


def _with_baselines(panel: DataFrame) -> DataFrame:
    company_window = Window.partitionBy("promo_ean", "company")
    network_window = Window.partitionBy("promo_ean")

    def sum_unpromoted(name: str) -> Column:
        return F.sum(F.when(F.col("running") == 0, F.col(name)).otherwise(0))

    def estimate_baseline_ratio(name: str) -> Column:
        prior_weight = F.avg("control").over(company_window) * _PRIOR_DAYS
        network_ratio = F.try_divide(
            sum_unpromoted(name).over(network_window),
            sum_unpromoted("control").over(network_window),
        )
        return (
            sum_unpromoted(name).over(company_window) + prior_weight * network_ratio
        ) / (sum_unpromoted("control").over(company_window) + prior_weight)

    return panel.withColumns(
        {
            f"baseline_{name}": estimate_baseline_ratio(name) * F.col("control")
            for name in _MEASURES
        }
    )


def _aggregate_by_promotion(promoted_days: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum each promotion's share of actual and baseline sales, and its company's other sales in the same period."""
    allocated_cols = [*_MEASURES, *(f"baseline_{name}" for name in _MEASURES)]
    return (
        promoted_days.join(periods, _PRODUCT_KEY)
        .filter(is_in_period())
        .groupBy(*_PROMOTION_KEY)
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("running") > 1).alias("shared_days"),
            F.sum("control").alias("control"),
            *(
                F.sum(F.col(name) / F.col("running")).alias(name)
                for name in allocated_cols
            ),
            *(
                F.sum(F.col(f"day_{name}") - F.col(name)).alias(f"other_{name}")
                for name in ("net", "margin")
            ),
        )
    )


def _estimate_shop_promo_intensity(
    shop_sales: DataFrame, promoted_days: DataFrame
) -> DataFrame:
    """Return each shop-day's `control` sales, unit uplift (`extra`) and intensity (`pull`, uplift per control unit).

    Intensity is measured at the company's other shops (leave-one-out), so shop noise is not mistaken for displacement.
    """
    baseline_ratio = F.zeroifnull(F.col("baseline_quantity") / F.col("control"))
    active_promotions = promoted_days.select(
        *_DAY_KEY, "promo_ean", baseline_ratio.alias("usual_ratio")
    )
    shop_days = materialize(
        skew_join(shop_sales, active_promotions, [*_DAY_KEY, "promo_ean"], "left")
        .groupBy(*_DAY_KEY, "shop_id")
        .agg(
            _sum_control_quantity(),
            sum_or_zero(F.when(F.isnotnull("usual_ratio"), F.col("quantity"))).alias(
                "promoted"
            ),
        )
    )
    company_days = (
        shop_days.unionByName(active_promotions, allowMissingColumns=True)
        .groupBy(*_DAY_KEY)
        .agg(F.struct(*sum_columns("control", "promoted", "usual_ratio")).alias("all"))
    )
    leave_one_out_ratio = F.try_divide(
        F.col("all.promoted") - F.col("promoted"),
        F.col("all.control") - F.col("control"),
    )
    uplift = F.col("promoted") - F.col("all.usual_ratio") * F.col("control")
    return skew_join(shop_days, company_days, _DAY_KEY).select(
        *_DAY_KEY,
        "shop_id",
        "control",
        uplift.alias("extra"),
        (leave_one_out_ratio - F.col("all.usual_ratio")).alias("pull"),
    )


def _estimate_displacement_rate(
    shop_sales: DataFrame, promoted_days: DataFrame
) -> Column:
    """Estimate the units displaced per extra promoted unit (0 to 1), as a struct-valued scalar subquery.

    This is an instrumental-variable estimate: the drop in a shop's control sales divided by its uplift, with promotion
    intensity at the other shops as the instrument. Each shop is detrended with its own centred 7-day window, so shops
    that start or stop reporting do not bias the slope. A company's shops share daily intensity and noise, so the
    standard error is clustered by company and day.
    """
    shop_window = Window.partitionBy("company", "shop_id")
    weekday_window = Window.partitionBy("company", "shop_id", F.weekday("sale_date"))
    day = F.unix_date("sale_date")
    rolling_window = shop_window.orderBy(day).rangeBetween(-3, 3)
    intensity = F.col("pull")
    control = F.col("control")
    weekday_mean = F.col("usual")
    company_days = (
        _estimate_shop_promo_intensity(shop_sales, promoted_days)
        .filter(intensity.isNotNull())
        .withColumn(
            "has_week_around",
            day.between(
                F.min(day).over(shop_window) + 3, F.max(day).over(shop_window) - 3
            ),
        )
        .withColumn("usual", F.avg(control).over(weekday_window))
        .withColumn(
            "expected",
            weekday_mean
            * F.avg(F.try_divide(control, weekday_mean)).over(rolling_window),
        )
        .withColumn(
            "extra",
            F.col("extra")
            - weekday_mean
            * F.avg(F.try_divide("extra", weekday_mean)).over(rolling_window),
        )
        .withColumn("pull", intensity - F.avg(intensity).over(rolling_window))
        .filter("has_week_around")
        .withColumn("pull", intensity - F.avg(intensity).over(weekday_window))
        .groupBy(*_DAY_KEY)
        .agg(
            F.sum(intensity * (F.col("expected") - control)).alias("fall"),
            F.sum(intensity * F.col("extra")).alias("rise"),
        )
    )
    control_drop = F.col("fall")
    uplift = F.col("rise")
    slope = F.try_divide(F.sum(control_drop), F.sum(uplift))
    residual_sum_squares = (
        F.sum(control_drop * control_drop)
        - 2 * slope * F.sum(control_drop * uplift)
        + slope * slope * F.sum(uplift * uplift)
    )
    # Weak-instrument check: the ratio is uninformative unless promotions produce a significant uplift.
    has_significant_uplift = F.sum(uplift) > _CONFIDENCE_Z_SCORE * F.sqrt(
        F.sum(uplift * uplift)
    )
    margin_of_error = F.when(
        has_significant_uplift,
        _CONFIDENCE_Z_SCORE * F.sqrt(F.abs(residual_sum_squares)) / F.sum(uplift),
    )

    def clip_to_unit_interval(value: Column, default: float) -> Column:
        return F.least(
            F.greatest(F.coalesce(value, F.lit(default)), F.lit(0.0)), F.lit(1.0)
        )

    estimate = clip_to_unit_interval(slope, 0.0)
    fit_summary = F.struct(
        estimate.alias("displacement"),
        clip_to_unit_interval(estimate - margin_of_error, 0.0).alias(
            "displacement_low"
        ),
        clip_to_unit_interval(estimate + margin_of_error, 1.0).alias(
            "displacement_high"
        ),
        F.coalesce(margin_of_error <= _RELIABILITY_TOLERANCE, F.lit(False)).alias(
            "displacement_reliable"
        ),
    )
    return materialize(company_days.agg(fit_summary)).scalar()
