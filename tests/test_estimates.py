"""Validate turnover and promotion effect estimates against ground truth and held-out days."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    day,
    create_df,
    make_promotion,
    collect_sorted_rows,
    run_sql,
    make_sale,
    get_sample_tables_dir,
    shop,
)
from tillbook import jobs
from tillbook.definitions import load_sql_definition
from tillbook.jobs.period import FORECAST_CUTOFF
from tillbook.models.forecast import forecast_daily_sales
from tillbook.models.missing_turnover import estimate_missing_days
from tillbook.models.promo_effects import estimate_incremental_effects
from tillbook.operators.lines import valid_lines
from tillbook.sources.tables import read_sales, read_shops


def nth_day(offset):
    return day(1) + timedelta(offset)


def get_net_by_shop_day(tables_dir):
    rows = run_sql(load_sql_definition("shop_days"), tables_dir).to_pylist()
    return {(row["shop_id"], row["sale_date"]): float(row["net"]) for row in rows}


def create_valid_sales_df(spark, daily_net):
    lines = [
        make_sale(shop_id, sale_date=sale_date, unit_net=net)
        for (shop_id, sale_date), net in daily_net.items()
    ]
    return valid_lines(create_df(spark, "shop_sales", lines))


def reference_missing_day_estimates(daily_net):
    """Estimate missing days by running iterative proportional fitting on the full shop-by-day matrix to convergence."""
    observed = {key: net for key, net in daily_net.items() if net > 0}
    shops, days = (sorted(set(keys)) for keys in zip(*observed))
    matrix = np.array(
        [
            [observed.get((shop_id, sale_date), 0) for sale_date in days]
            for shop_id in shops
        ]
    )
    observed_mask = matrix > 0
    day_levels = np.ones(len(days))
    previous_levels = np.zeros(len(days))
    while not np.allclose(day_levels, previous_levels, rtol=1e-14, atol=0):
        shop_levels = matrix.sum(axis=1) / (observed_mask @ day_levels)
        previous_levels = day_levels
        day_levels = matrix.sum(axis=0) / (shop_levels @ observed_mask)
    estimates = {}
    for shop_id, shop_level in zip(shops, shop_levels):
        shop_dates = [
            sale_date for sale_date in days if (shop_id, sale_date) in observed
        ]
        for sale_date, day_level in zip(days, day_levels):
            if (
                shop_dates[0] < sale_date < shop_dates[-1]
                and sale_date.weekday() in {d.weekday() for d in shop_dates}
                and (shop_id, sale_date) not in daily_net
            ):
                estimates[shop_id, sale_date] = shop_level * day_level
    return estimates


def collect_by_shop_day(estimates_df):
    return {
        (shop_id, sale_date): net for shop_id, sale_date, net in estimates_df.collect()
    }


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_missing_day_estimates_match_brute_force(spark, awkward_tables, scale):
    tables_dir = awkward_tables if scale == "awkward" else get_sample_tables_dir(scale)
    expected = reference_missing_day_estimates(get_net_by_shop_day(tables_dir))
    assert expected and collect_by_shop_day(
        jobs.estimate_missing_turnover(spark, tables_dir)
    ) == pytest.approx(expected, rel=1e-9)


def test_missing_day_estimates_converge_for_long_chain_of_overlapping_shops(spark):
    rng = random.Random(2)
    daily_net = {
        (n, nth_day(7 * (n + week))): float(rng.randint(20, 900))
        for n in range(25)
        for week in (0, 1, 3)
    }
    estimates = collect_by_shop_day(
        estimate_missing_days(create_valid_sales_df(spark, daily_net))
    )
    assert estimates == pytest.approx(
        reference_missing_day_estimates(daily_net), rel=1e-8
    )


def test_closed_days_and_days_with_non_positive_turnover_are_not_estimated(spark):
    daily_net = {(1, nth_day(n)): 100.0 + n for n in range(22)}
    daily_net |= {
        (2, nth_day(n)): 2 * (100.0 + n) for n in range(1, 21) if n % 7 != 6 and n != 9
    }
    daily_net |= {(2, nth_day(10)): -5.0, (2, nth_day(11)): 0.0, (3, nth_day(3)): -1.0}
    assert collect_by_shop_day(
        estimate_missing_days(create_valid_sales_df(spark, daily_net))
    ) == pytest.approx({(2, nth_day(9)): 218.0})


def test_shops_without_overlapping_days_get_positive_estimates(spark):
    daily_net = {(1, nth_day(0)): 10.0, (1, nth_day(14)): 30.0, (2, nth_day(7)): 5000.0}
    ((shop_id, sale_date, net),) = estimate_missing_days(
        create_valid_sales_df(spark, daily_net)
    ).collect()
    assert (shop_id, sale_date) == (1, nth_day(7)) and 0 < net < math.inf


def test_forecast_outperforms_shop_mean_baseline_on_held_out_days(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    daily_net = get_net_by_shop_day(tables_dir)
    history_by_shop = defaultdict(list)
    for (shop_id, sale_date), net in daily_net.items():
        if sale_date < FORECAST_CUTOFF:
            history_by_shop[shop_id].append(net)
    rows = jobs.turnover_forecast(spark, tables_dir).collect()
    horizon = [FORECAST_CUTOFF + timedelta(n) for n in range(14)]
    eligible_shops = sorted(
        shop_id for shop_id, history in history_by_shop.items() if len(history) >= 14
    )
    assert sorted(row[:2] for row in rows) == list(
        itertools.product(eligible_shops, horizon)
    )
    assert all(
        row.actual_net == daily_net.get(row[:2]) and math.isfinite(row.forecast_net)
        for row in rows
    )
    rows_with_actuals = [row for row in rows if row.actual_net is not None]
    forecast_mae = fmean(
        abs(row.actual_net - row.forecast_net) for row in rows_with_actuals
    )
    assert forecast_mae < 0.88 * fmean(
        abs(row.actual_net - fmean(history_by_shop[row.shop_id]))
        for row in rows_with_actuals
    )


def test_forecast_ignores_future_data_and_handles_edge_case_histories(spark):
    patterns = {
        1: lambda n: 400.0 if n % 7 == 4 else 100.0,
        2: lambda n: 0.0,
        3: lambda n: -20.0,
    }
    past = {
        (shop_id, nth_day(n)): net(n)
        for shop_id, net in patterns.items()
        for n in range(70)
    }
    past |= {(4, nth_day(n - 40_000)): 50.0 for n in range(14)} | {
        (5, nth_day(n)): 50.0 for n in range(13)
    }
    future = {
        (shop_id, nth_day(n)): 9000.0 for shop_id in range(1, 7) for n in range(70, 90)
    }
    columns = "shop_id", "sale_date", "forecast_net"
    forecasts = collect_sorted_rows(
        forecast_daily_sales(create_valid_sales_df(spark, past), nth_day(70)), *columns
    )
    assert forecasts == collect_sorted_rows(
        forecast_daily_sales(create_valid_sales_df(spark, past | future), nth_day(70)),
        *columns,
    )
    patterns[4] = lambda n: 50.0
    expected = {
        (shop_id, nth_day(n)): net(n)
        for shop_id, net in patterns.items()
        for n in range(70, 84)
    }
    assert {row[:2]: row[2] for row in forecasts} == pytest.approx(expected, rel=0.1)


def simulate_promotion_effects(spark, promotions, lift, displacement):
    """Estimate promotion effects on synthetic sales with a trend, Friday peaks and a shop that stops reporting.

    Return the effects and the true baseline quantity per company and day.
    """
    companies = {1: "North", 2: "North", 3: "South"}
    lines = []
    baselines = defaultdict(float)
    for shop_id, company in companies.items():
        for n in range(40 if shop_id == 2 else 84):
            sale_date, baseline = nth_day(n), 10 * (1 + n / 100) * (
                2 if n % 7 == 4 else 1
            )
            is_promoted = any(
                p["company"] == company
                and p["valid_from"] <= sale_date <= p["valid_to"]
                for p in promotions
            )
            extra_quantity = baseline * lift * is_promoted
            baselines[company, sale_date] += baseline
            lines.append(
                make_sale(
                    shop_id,
                    sale_date=sale_date,
                    quantity=baseline + extra_quantity,
                    unit_net=4.0 if is_promoted else 5.0,
                )
            )
            lines.append(
                make_sale(
                    shop_id,
                    sale_date=sale_date,
                    ean="99",
                    quantity=20 * baseline - displacement * extra_quantity,
                )
            )
    edge_case_lines = [
        make_sale(1, quantity=3e7, unit_gross=None),
        make_sale(1, sale_date=None),
        make_sale(1, quantity=-2.0),
        make_sale(404),
    ]
    shops_df = create_df(
        spark,
        "shops",
        [shop(shop_id, company=name) for shop_id, name in companies.items()]
        + [shop(1)],
    )
    valid_df = valid_lines(create_df(spark, "shop_sales", lines + edge_case_lines))
    return (
        estimate_incremental_effects(
            valid_df, shops_df, create_df(spark, "promotions", promotions)
        ).collect(),
        baselines,
    )


def make_promotion_between(company, start_offset, end_offset):
    return make_promotion(
        company=company, valid_from=nth_day(start_offset), valid_to=nth_day(end_offset)
    )


@pytest.mark.parametrize("lift, displacement", [(0.0, 0.0), (1.0, 0.0), (1.0, 0.4)])
def test_promotion_effects_match_ground_truth(spark, lift, displacement):
    promotions = [
        make_promotion_between("North", 10, 19),
        make_promotion_between("North", 36, 46),
        make_promotion_between("South", 52, 66),
    ]
    effects, baselines = simulate_promotion_effects(
        spark, promotions * 2, lift, displacement
    )
    assert len(effects) == 3
    for row in effects:
        period = [
            row.valid_from + timedelta(n)
            for n in range((row.valid_to - row.valid_from).days + 1)
        ]
        baseline = sum(baselines[row.company, sale_date] for sale_date in period)
        assert row.quantity == pytest.approx(baseline * (1 + lift))
        assert row.baseline_quantity == pytest.approx(baseline, rel=0.01)
        assert row.extra_net == pytest.approx(
            baseline * (4 * (1 + lift) - 5), abs=baseline * 0.05
        )
        assert row.displaced_net == pytest.approx(
            baseline * 5 * lift * displacement, abs=baseline * 0.1
        )
        assert row.incremental_margin == pytest.approx(
            baseline * (lift - 1 - 2 * lift * displacement), abs=baseline * 0.05
        )
        assert row.incremental_net == pytest.approx(row.extra_net - row.displaced_net)


def test_full_displacement_yields_no_incremental_turnover(spark):
    """A fixed share of purchases shifts to promoted products, regardless of how many are on promotion."""
    rng = random.Random(6)
    promotions = [
        make_promotion_between("North", start, start + rng.choice([1, 2, 3]))
        for start in rng.sample(range(80), 16)
    ]
    promotions = [
        promotion | {"promo_ean": product}
        for product, promotion in enumerate(promotions)
    ]
    lines = []
    for shop_id, n in itertools.product(range(20), range(84)):
        promoted_eans = [
            p["promo_ean"]
            for p in promotions
            if p["valid_from"] <= nth_day(n) <= p["valid_to"]
        ]
        quantity_by_ean = Counter(
            rng.choice(
                promoted_eans if promoted_eans and rng.random() < 0.1 else range(100)
            )
            for _ in range(60)
        )
        lines += [
            make_sale(shop_id, sale_date=nth_day(n), ean=str(ean), quantity=float(q))
            for ean, q in quantity_by_ean.items()
        ]
    valid_df = valid_lines(create_df(spark, "shop_sales", lines))
    shops_df = create_df(spark, "shops", map(shop, range(20)))
    effects = estimate_incremental_effects(
        valid_df, shops_df, create_df(spark, "promotions", promotions)
    ).toPandas()
    assert (effects.extra_net > 0).all() and abs(
        effects.incremental_net.sum()
    ) < 0.2 * effects.extra_net.sum()
    assert effects.displacement_reliable.all() and effects.displacement_low.min() > 0.7


def test_displacement_is_flagged_unreliable_with_few_shops(spark):
    effects = jobs.promo_incremental_effect(
        spark, get_sample_tables_dir("sf0.01")
    ).toPandas()
    assert not effects.displacement_reliable.any()
    assert (effects.displacement_high - effects.displacement_low).min() > 0.25


def test_overlapping_promotion_effects_are_not_double_counted(spark):
    effects, baselines = simulate_promotion_effects(
        spark,
        [
            make_promotion_between("North", 10, 19),
            make_promotion_between("North", 15, 24),
        ],
        1.0,
        0.0,
    )
    assert [(row.days, row.shared_days) for row in effects] == [(10, 5), (10, 5)]
    expected_extra_quantity = sum(baselines["North", nth_day(n)] for n in range(10, 25))
    assert sum(row.extra_quantity for row in effects) == pytest.approx(
        expected_extra_quantity, rel=0.01
    )


def test_promotions_without_baseline_have_null_estimates(spark):
    promotions = [
        make_promotion_between("North", 0, 90),
        make_promotion_between("South", 0, 90),
        make_promotion_between("Nobody", 5, 9),
        make_promotion_between("North", 9, 5),
    ]
    effects, _ = simulate_promotion_effects(spark, promotions, 1.0, 0.0)
    assert sorted((row.company, row.days, row.incremental_net) for row in effects) == [
        ("Nobody", 0, None),
        ("North", 84, None),
        ("South", 84, None),
    ]


def test_placebo_promotions_show_negligible_effect(spark):
    """Real promotions show a clear sales lift; placebo promotions on unpromoted products must not."""
    tables_dir = get_sample_tables_dir("sf0.1")
    real_effects = jobs.promo_incremental_effect(spark, tables_dir).dropna().collect()
    assert sum(row.extra_quantity for row in real_effects) > 0.3 * sum(
        row.baseline_quantity for row in real_effects
    )
    unpromoted_sql = f"""
        SELECT product FROM ({load_sql_definition("valid_lines")}) ANTI JOIN promotions ON product = promo_ean
        WHERE product IS NOT NULL GROUP BY product ORDER BY count(*) DESC, product LIMIT 30"""
    companies = run_sql("SELECT DISTINCT company FROM shops", tables_dir)[
        "company"
    ].to_pylist()
    placebo_promotions = [
        make_promotion_between(company, 2 * n, 2 * n + 12) | {"promo_ean": product}
        for n, product in enumerate(
            run_sql(unpromoted_sql, tables_dir)["product"].to_pylist()
        )
        for company in companies
    ]
    inputs = (
        valid_lines(read_sales(spark, tables_dir)),
        read_shops(spark, tables_dir),
        create_df(spark, "promotions", placebo_promotions),
    )
    placebo_effects = estimate_incremental_effects(*inputs).dropna().collect()
    assert abs(sum(row.extra_quantity for row in placebo_effects)) < 0.05 * sum(
        row.baseline_quantity for row in placebo_effects
    )
