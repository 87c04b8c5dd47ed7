"""Boundary tests for the business rules, with expected results computed by hand."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    day,
    edit,
    create_df,
    make_promotion,
    collect_sorted_rows,
    make_sale,
    shop,
)
from tillbook.operators import (
    completeness,
    history,
    network,
    prices,
    products,
    promotions,
    quality,
    rankings,
    turnover,
)
from tillbook.operators.lines import valid_lines
from tillbook.streaming.turnover import aggregate_weekly_turnover


@pytest.fixture
def valid(spark):
    return lambda lines: valid_lines(create_df(spark, "shop_sales", lines))


@pytest.fixture
def registry(spark):
    return lambda shops: create_df(spark, "shops", shops)


def test_anomaly_threshold_applies_to_rounded_total(valid):
    lines_df = valid(
        [
            make_sale(1, unit_gross=9999.994),
            make_sale(2, unit_gross=9999.996),
            make_sale(3, quantity=-1e6),
        ]
    )
    assert collect_sorted_rows(lines_df, "shop_id") == [(1,), (3,)]


def test_turnover_sum_is_exact_regardless_of_partitioning(valid, registry):
    lines_df = valid(
        [make_sale(1, unit_net=0.1)] * 1000
        + [make_sale(1, unit_net=1e12), make_sale(1, unit_net=-1e12)]
    )
    for num_partitions in (1, 7):
        daily_df = turnover.compute_daily_turnover(
            lines_df.repartition(num_partitions), registry([shop(1)])
        )
        assert collect_sorted_rows(daily_df, "net_total") == [(100.0,)]


def test_reconciliation_accounts_for_all_differences(spark, registry):
    lines = [
        make_sale(1),
        make_sale(1, quantity=2000.0),
        make_sale(2),
        make_sale(3),
        make_sale(404),
    ]
    shops_df = registry(
        [shop(1), shop(2), shop(2), shop(2, company="South"), shop(3, company=None)]
    )
    reconciliation_df = turnover.reconcile_turnover(
        create_df(spark, "shop_sales", lines), shops_df
    )
    assert [row[2:] for row in collect_sorted_rows(reconciliation_df)] == [
        ("received", 5, 10020.0),
        ("anomalies", -1, -10000.0),
        ("undated", 0, 0.0),
        ("no_company", -2, -10.0),
        ("repeated_in_registry", 2, 10.0),
        ("reported", 4, 20.0),
    ]


def test_ranking_breaks_tie_at_cutoff_by_lowest_shop_id(valid, registry):
    net_by_shop = {shop_id: 100.0 + shop_id for shop_id in range(1, 10)} | {
        10: 50.0,
        11: 50.0,
        12: 1.0,
    }
    lines_df = valid(
        [make_sale(shop_id, unit_net=net) for shop_id, net in net_by_shop.items()]
    )
    rankings_df = rankings.rank_top_and_bottom_shops(
        lines_df, registry(map(shop, net_by_shop))
    )
    assert collect_sorted_rows(rankings_df.filter("rank = 10"), "side", "shop_id") == [
        ("bottom", 7),
        ("top", 10),
    ]


def test_format_share_rounds_half_to_even(registry):
    mix_df = network.format_mix(
        registry([shop(0, shop_format="Super"), *map(shop, range(1, 16))])
    )
    assert collect_sorted_rows(mix_df, "shop_format", "label") == [
        ("Mini", "93.8%\n15"),
        ("Super", "6.2%\n1"),
    ]


def test_survival_estimate_right_censors_active_shops(registry):
    def make_shop_with_tenure(shop_id, tenure_days, has_departed):
        joined_on = day(1) - timedelta(tenure_days)
        return shop(
            shop_id,
            joined_on=joined_on,
            left_on=day(1) if has_departed else date(2030, 1, 1),
        )

    shops_df = registry(
        [
            make_shop_with_tenure(1, 10, True),
            make_shop_with_tenure(2, 20, False),
            make_shop_with_tenure(3, 30, True),
            make_shop_with_tenure(4, 30, False),
        ]
    )
    assert collect_sorted_rows(
        network.estimate_survival_by_format(shops_df, day(1))
    ) == [("Mini", 10, 4, 1, 0.75), ("Mini", 30, 2, 1, 0.375)]


def test_reporting_gaps_ignore_days_when_no_shop_reported(valid):
    baseline_lines = [
        make_sale(1, sale_date=day(day_of_month))
        for day_of_month in (1, 2, 3, 5, 6, 7, 8, 9)
    ]
    gaps_df = completeness.find_reporting_gaps(
        valid(
            [
                *baseline_lines,
                make_sale(2, sale_date=day(1)),
                make_sale(2, sale_date=day(6)),
            ]
        )
    )
    assert collect_sorted_rows(gaps_df) == [
        (2, day(2), day(5), 3, False),
        (2, day(7), day(9), 3, True),
    ]


def test_product_starting_on_abc_boundary_is_assigned_to_next_class(valid, registry):
    lines_df = valid(
        [
            make_sale(1, ean=str(product), unit_net=net)
            for product, net in enumerate([0.7, 0.1, 0.1, 0.05, 0.05])
        ]
    )
    classes_df = products.assign_abc_classes(lines_df, registry([shop(1)]))
    assert collect_sorted_rows(classes_df, "product", "abc") == list(enumerate("AABBC"))


def test_detects_closed_and_ongoing_stockouts_only_for_frequently_sold_products(valid):
    sale_days_by_ean = {
        "1": range(1, 31),
        "2": [*range(1, 11), *range(16, 31)],
        "3": range(1, 31, 3),
        "4": range(1, 16),
    }
    lines_df = valid(
        [
            make_sale(1, ean=ean, sale_date=day(day_of_month))
            for ean, days in sale_days_by_ean.items()
            for day_of_month in days
        ]
    )
    assert collect_sorted_rows(products.detect_stockouts(lines_df)) == [
        (1, 2, day(10), day(16), 5, pytest.approx(1 / math.comb(30, 5)), 25.0),
        (1, 4, day(15), None, 15, pytest.approx(1 / math.comb(30, 15)), 75.0),
    ]


def test_detects_injected_stockouts_but_not_random_sales_gaps(valid):
    rng = random.Random(1)
    injected_stockouts = {(1, 0): range(20, 50), (2, 0): range(60, 90)}
    lines = [
        make_sale(shop_id, ean=str(product), sale_date=day(1) + timedelta(day_offset))
        for shop_id, product, day_offset in itertools.product(
            range(30), range(40), range(90)
        )
        if rng.random() < 0.7 / (1 + product / 4)
        and day_offset not in injected_stockouts.get((shop_id, product), ())
    ]
    assert collect_sorted_rows(
        products.detect_stockouts(valid(lines)), "shop_id", "product"
    ) == list(injected_stockouts)


def test_inflation_is_robust_to_price_outliers(valid, registry):
    lines = [
        make_sale(
            shop_id,
            sale_date=day(day_of_month, month),
            unit_gross=price * (10 if day_of_month == shop_id == month == 1 else 1),
        )
        for shop_id, day_of_month, (month, price) in itertools.product(
            (1, 2), (1, 2, 3), [(1, 5.0), (2, 5.1)]
        )
    ]
    assert collect_sorted_rows(
        prices.compute_inflation(valid(lines), registry([shop(1), shop(2)])), "fisher"
    ) == [(pytest.approx(102),)]


def test_extreme_total_on_valid_line_does_not_overflow(valid, registry):
    lines_df = valid([make_sale(1, unit_gross=None, quantity=1e18), make_sale(2)])
    daily_df = turnover.compute_daily_turnover(lines_df, registry([shop(1), shop(2)]))
    assert collect_sorted_rows(daily_df, "shop_id", "net_total") == [
        (1, 5e18),
        (2, 5.0),
    ]


def test_inflation_ignores_sales_mix_shift_to_higher_priced_shop(valid, registry):
    january_lines = [
        make_sale(1, unit_gross=1.0, quantity=9.0),
        make_sale(2, unit_gross=2.0),
    ]
    february_lines = [
        make_sale(1, unit_gross=1.5),
        make_sale(2, unit_gross=3.0, quantity=9.0),
        make_sale(2, ean="5", unit_gross=80.0),
    ]
    lines_df = valid(
        january_lines + [line | {"sale_date": day(1, 2)} for line in february_lines]
    )
    price_index_df = prices.compute_inflation(lines_df, registry([shop(1), shop(2)]))
    assert collect_sorted_rows(price_index_df) == [
        ("North", day(1, 2), 2, 150.0, 150.0, 150.0)
    ]


def test_overlapping_and_open_ended_promotions_are_split_into_disjoint_periods(spark):
    max_date = date(9999, 12, 31)
    promotion_rows = [
        make_promotion(valid_to=max_date),
        make_promotion(valid_from=day(10), valid_to=day(12), shelf_gross=5.0),
    ] * 2
    effective_prices_df = promotions.build_effective_prices(
        create_df(spark, "promotions", promotion_rows)
    )
    assert collect_sorted_rows(
        effective_prices_df, "valid_from", "valid_to", "prices", "lowest_gross"
    ) == [
        (day(1), day(9), 1, 6.15),
        (day(10), day(12), 2, 5.0),
        (day(13), max_date, 1, 6.15),
    ]


def test_files_are_duplicates_only_if_line_frequencies_match(spark):
    eans_by_file = {
        "first": "112",
        "reordered": "211",
        "other counts": "122",
        "shorter": "12",
    }
    lines = [
        make_sale(1, ean=ean, source_file=name)
        for name, eans in eans_by_file.items()
        for ean in eans
    ]
    assert collect_sorted_rows(
        quality.find_duplicate_files(create_df(spark, "shop_sales", lines))
    ) == [("reordered", "first", 3)]


def test_history_skips_no_op_updates_and_leaves_gap_after_delete(spark, registry):
    timestamps = [datetime(2024, 1, day_of_month) for day_of_month in range(1, 5)]
    updates = [
        edit(1, timestamps[0], 1, tills=9),
        edit(2, timestamps[1], 1, company="Overruled"),
        edit(3, timestamps[1], 1, company="South"),
        edit(4, timestamps[3], 1, company="South"),
        edit(5, timestamps[2], 1, removed=True),
    ]
    versions_df = history.build_shop_versions(
        registry([shop(1)]), create_df(spark, "shop_updates", updates)
    )
    assert collect_sorted_rows(
        versions_df, "version", "company", "valid_from", "valid_to"
    ) == [
        (1, "North", None, timestamps[1]),
        (2, "South", timestamps[1], timestamps[2]),
        (3, "South", timestamps[3], None),
    ]


def test_week_closes_at_midnight_after_three_day_grace_period(valid):
    cutoff = datetime(2024, 1, 11)
    lines_df = valid(
        [
            make_sale(1, received_at=cutoff - timedelta(microseconds=1)),
            make_sale(1, received_at=cutoff),
        ]
    )
    assert collect_sorted_rows(
        aggregate_weekly_turnover(lines_df), "week", "closed_lines", "late_lines"
    ) == [(day(1), 1, 1)]
