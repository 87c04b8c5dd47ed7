"""Short-term forecast of each shop's daily net sales: an exponentially weighted level plus weekday seasonality.

A square-root transform stabilizes the variance and brings the mean close to the median, which is the
forecast that minimizes absolute error. Fitting needs only sums over each shop's daily sales.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents, round_half_even
from tillbook.operators.turnover import shop_days

# Half-life of the exponential weights used to estimate the level.
_HALF_LIFE_DAYS = 28
# Shrink each weekday effect towards zero with this many pseudo-observations of an average day.
_PRIOR_DAYS = 1
# Winsorize each shop's daily sales at these quantiles.
_TRIM_QUANTILES = [0.03, 0.97]


def forecast_daily_sales(
    valid_lines: DataFrame, cutoff: date, horizon_days: int = 14, min_days: int = 14
) -> DataFrame:
    """Return daily `forecast_net` and `actual_net` from `cutoff`, for shops with at least `min_days` of prior sales."""
    shop_window = Window.partitionBy("shop_id")
    weekday = F.weekday("sale_date")
    days_ahead = F.datediff("sale_date", F.lit(cutoff))
    sqrt_history = F.when(
        days_ahead < 0, F.signum("net_cents") * F.sqrt(F.abs("net_cents"))
    )
    winsorized = F.greatest(
        F.col("bounds")[0], F.least(F.col("bounds")[1], sqrt_history)
    )
    weight = F.when(
        days_ahead < 0,
        F.pow(0.5, F.datediff("last_known", "sale_date") / _HALF_LIFE_DAYS),
    )
    weekday_window = Window.partitionBy("shop_id", weekday)
    weekday_effect = F.sum("deviation").over(weekday_window) / (
        F.count("deviation").over(weekday_window) + _PRIOR_DAYS
    )
    fitted = (
        shop_days(
            valid_lines.filter(
                F.col("sale_date") < F.date_add(F.lit(cutoff), horizon_days)
            )
        )
        .withColumns(
            {
                "bounds": F.percentile(sqrt_history, _TRIM_QUANTILES).over(shop_window),
                "last_known": F.max(F.when(days_ahead < 0, F.col("sale_date"))).over(
                    shop_window
                ),
            }
        )
        .withColumn("root", F.when(days_ahead < 0, winsorized))
        .withColumn("deviation", F.col("root") - F.avg("root").over(shop_window))
        .withColumn("effect", weekday_effect)
        .groupBy("shop_id")
        .agg(
            F.count("root").alias("known_days"),
            (F.sum(weight * (F.col("root") - F.col("effect"))) / F.sum(weight)).alias(
                "level"
            ),
            F.array(
                *(F.max(F.when(weekday == day, F.col("effect"))) for day in range(7))
            ).alias("effects"),
            F.map_from_entries(
                F.collect_list(
                    F.when(days_ahead >= 0, F.struct("sale_date", "net_cents"))
                )
            ).alias("actual"),
        )
        .filter(F.col("known_days") >= min_days)
    )
    sqrt_forecast = F.col("level") + F.zeroifnull(F.col("effects")[weekday])
    horizon = F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), horizon_days - 1))
    return fitted.withColumn("sale_date", F.explode(horizon)).select(
        "shop_id",
        "sale_date",
        from_cents(F.col("actual")[F.col("sale_date")]).alias("actual_net"),
        round_half_even(from_cents(sqrt_forecast * F.abs(sqrt_forecast))).alias(
            "forecast_net"
        ),
    )
