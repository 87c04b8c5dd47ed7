"""Impute turnover for the days on which a shop failed to report.

Daily turnover is modelled as a shop level times a day level, fitted to match the observed totals of every
shop and every day (iterative proportional fitting). Shop levels are derived from day levels, so only the
latter are iterated. Each iteration runs one Spark aggregation that returns one row per day.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.turnover import shop_days
from tillbook.plans.workspace import materialize

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 2000
_HISTORY_SIZE = 40


def estimate_missing_days(valid: DataFrame) -> DataFrame:
    """Return `estimated_net` for each day without a valid line between a shop's first and last observed day.

    A shop-day is observed if its net sales are positive. Weekdays on which a shop is never observed are
    skipped as closing days. Days on which no shop is observed are also skipped, as they have no day level.
    """
    shops = materialize(_build_shop_histories(valid))
    daily_totals = (
        shops.select(F.inline("observed"))
        .groupBy("day")
        .agg(F.sum("cents").alias("cents"))
        .collect()
    )
    daily_totals.sort()
    days = _array_literal([row.day for row in daily_totals], "int")
    # From here on, days are identified by their zero-based index in `days`.
    day_indices = F.transform(
        "observed.day", lambda day: (F.array_position(days, day) - 1).cast("int")
    )
    shops = shops.withColumn("places", day_indices)
    day_levels = _array_literal(
        _fit_day_levels(
            shops, np.array([row.cents for row in daily_totals], dtype=float)
        ).tolist(),
        "double",
    )
    day = F.col("day")
    index_range = F.sequence(F.array_min("places"), F.array_max("places"))
    return (
        shops.withColumns(
            {
                "shop_level": F.col("cents") / 100 / _sum_at_indices(day_levels),
                "weekdays": F.array_distinct(
                    F.transform("observed.day", lambda epoch_day: F.pmod(epoch_day, 7))
                ),
            }
        )
        .withColumn("place", F.explode(F.array_except(index_range, "places")))
        .withColumn("day", days[F.col("place")])
        .filter(
            F.array_contains("weekdays", F.pmod(day, 7))
            & ~F.array_contains("unobserved", day)
        )
        .select(
            "shop_id",
            F.date_from_unix_date(day).alias("sale_date"),
            (F.col("shop_level") * day_levels[F.col("place")]).alias("estimated_net"),
        )
    )


def _build_shop_histories(valid: DataFrame) -> DataFrame:
    """Return one row per shop with its `observed` days, their total `cents`, and days reported without turnover."""
    day = F.unix_date("sale_date")
    is_observed = F.col("net_cents") > 0
    entry = F.struct(day.alias("day"), F.col("net_cents").alias("cents"))
    return (
        shop_days(valid)
        .groupBy("shop_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_observed, entry))).alias("observed"),
            F.collect_list(F.when(~is_observed, day)).alias("unobserved"),
            F.sum(F.when(is_observed, F.col("net_cents"))).alias("cents"),
        )
        .filter(F.col("cents").isNotNull())
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _sum_at_indices(levels: Column) -> Column:
    return F.aggregate("places", F.lit(0.0), lambda acc, index: acc + levels[index])


def _fit_day_levels(shops: DataFrame, day_cents: np.ndarray) -> np.ndarray:
    if not day_cents.size:
        return day_cents
    # Shops with the same observed days can be aggregated into one row without changing the fit.
    patterns = materialize(shops.groupBy("places").agg(F.sum("cents").alias("cents")))

    def update_levels(log_levels: np.ndarray) -> tuple[np.ndarray, float]:
        daily_sums = (
            patterns.withColumn(
                "exposure",
                _sum_at_indices(_array_literal(np.exp(log_levels).tolist(), "double")),
            )
            .withColumn("place", F.explode("places"))
            .groupBy("place")
            .agg(
                F.sum(F.col("cents") / F.col("exposure")).alias("shop_levels"),
                F.sum(F.col("cents") * F.log("exposure") / F.size("places")).alias(
                    "penalties"
                ),
            )
        )
        _, shop_levels, penalties = np.array(sorted(daily_sums.collect())).T
        log_likelihood = (day_cents @ log_levels - penalties.sum()) / day_cents.sum()
        return np.log(day_cents / shop_levels), log_likelihood

    return np.exp(_solve_fixed_point(update_levels, np.zeros(day_cents.size)))


def _solve_fixed_point(
    step: Callable[[np.ndarray], tuple[np.ndarray, float]], initial_point: np.ndarray
) -> np.ndarray:
    """Find a fixed point of `step` using Anderson acceleration (Anderson, 1965).

    `step` returns a next iterate that is no worse, and the objective value of its input. Each call is a Spark
    job, so past iterates are extrapolated to converge sooner. Extrapolations that lower the objective are rejected.
    """
    point, best_objective = initial_point, -np.inf
    iterates: list[np.ndarray] = []
    residuals: list[np.ndarray] = []
    for iteration in range(1, _MAX_ITERATIONS + 1):
        next_point, objective = step(point)
        if (
            iterates
            and point is not iterates[-1]
            and objective < best_objective - _TOLERANCE
        ):
            point = iterates[-1]
            iterates = iterates[-1:]
            residuals = residuals[-1:]
            continue
        # Relax the tolerance gradually, since the rounding error of very long sums may exceed it.
        if np.abs(next_point - point).max() < _TOLERANCE * iteration:
            return next_point
        best_objective = objective
        iterates = [*iterates[-_HISTORY_SIZE:], next_point]
        residuals = [*residuals[-_HISTORY_SIZE:], next_point - point]
        weights = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=None
        )[0]
        correction = -weights @ np.diff(iterates, axis=0)
        point = (
            next_point + correction / max(1.0, np.abs(correction).max())
            if correction.any()
            else next_point
        )
    raise RuntimeError(f"The day levels did not settle within {_MAX_ITERATIONS} passes")
