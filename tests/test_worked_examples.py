"""Job tests on small synthetic inputs with hand-calculated results. Each example includes a boundary case.

By default, a sales line is one unit of product 17 on 2 January, at a cost of 3.00, for 5.00 net
and 6.15 gross, and a promotion offers that product at 6.15 for all of January.
"""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from tests.awkward import HEADER
from tests.support import (
    TABLE_JOBS,
    day,
    edit,
    make_promotion,
    collect_sorted_rows,
    make_sale,
    shop,
    write_tables,
)

JANUARY = day(1)
FEBRUARY = day(1, 2)
MARCH = day(1, 3)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its sorted rows. The registry defaults to shops 1 to 4."""

    def run_job(job, sales=(), columns="*", options=None, **tables):
        tables_dir = write_tables(
            tmp_path, **{"shops": map(shop, range(1, 5)), "shop_sales": sales, **tables}
        )
        return collect_sorted_rows(
            TABLE_JOBS[job](spark, tables_dir, **options or {}), *columns.split()
        )

    return run_job


def make_daily_sales(shop_id, days, month=1, **overrides):
    return [
        make_sale(shop_id, sale_date=day(day_of_month, month), **overrides)
        for day_of_month in days
    ]


def make_archived_file(name, *records, header=HEADER):
    return {
        "file_name": name,
        "received_at": datetime(2024, 1, 8),
        "content": "\n".join([header, *records]),
    }


def test_shop_calendar(run):
    shops = [shop(1, left_on=date(2019, 12, 31)), shop(2), shop(3, shop_format=None)]
    result = run(
        "shop_calendar",
        shops=shops,
        columns="shop_id joined_year joined_month left_year left_month",
    )
    assert result == [(1, 2020, 1, 2019, 12), (2, 2020, 1, None, None)]


def test_network_size_by_month(run):
    shops = [
        shop(1, joined_on=day(31), left_on=MARCH),
        shop(2, company="South", joined_on=day(29, 2)),
    ]
    assert run("network_size_by_month", shops=shops) == [
        ("North", JANUARY, 1, 0, 1),
        ("North", FEBRUARY, 0, 0, 1),
        ("North", MARCH, 0, 1, 0),
        ("South", FEBRUARY, 1, 0, 1),
        ("South", MARCH, 0, 0, 1),
    ]


def test_monthly_rankings(run):
    sales = [
        *make_daily_sales(1, [31]),
        make_sale(2),
        make_sale(3, unit_net=4.99),
        *make_daily_sales(3, [1], 2),
        make_sale(3, sale_date=None),
    ]
    assert run(
        "monthly_rankings",
        sales,
        "month side rank shop_id net_total",
        {"list_length": 1},
    ) == [
        (JANUARY, "bottom", 1, 3, 4.99),
        (JANUARY, "top", 1, 1, 5.0),
        (FEBRUARY, "bottom", 1, 3, 5.0),
        (FEBRUARY, "top", 1, 3, 5.0),
    ]


def test_shop_net_sales(run):
    shops = [shop(1), shop(2), shop(2), shop(3, company="South")]
    assert run(
        "shop_net_sales",
        [
            *make_daily_sales(1, [2, 3]),
            make_sale(2),
            make_sale(3),
            make_sale(3, quantity=-1.0),
        ],
        shops=shops,
    ) == [
        ("North", 1, 10.0, 2, 1, 50.0),
        ("North", 2, 10.0, 1, 2, 50.0),
        ("South", 3, 0.0, 1, 1, None),
    ]


def test_ranking_moves(run):
    sales = [
        make_sale(1, quantity=2.0),
        make_sale(2),
        *make_daily_sales(2, [1], 2),
        *make_daily_sales(1, [1], 3),
        *make_daily_sales(2, [1], 3),
    ]
    assert run("ranking_moves", sales, "month shop_id rank places_gained")[2:] == [
        (FEBRUARY, 2, 1, 1),
        (MARCH, 1, 1, None),
        (MARCH, 2, 2, -1),
    ]


def test_turnover_rollup(run):
    shops = [shop(1), shop(1, company="South"), shop(2)]
    result = run(
        "turnover_rollup",
        [make_sale(1), make_sale(2), make_sale(9)],
        "month level company shops net_total",
        shops=shops,
    )
    expected_totals = [
        ("company", "North", 2, 10.0),
        ("company", "South", 1, 5.0),
        ("network", None, 2, 15.0),
    ]
    expected_totals += [
        ("shop", "North", 1, 5.0),
        ("shop", "North", 1, 5.0),
        ("shop", "South", 1, 5.0),
    ]
    assert result == [
        (month, *row) for month in (None, JANUARY) for row in expected_totals
    ]


def test_vat_summary(run):
    sales = [
        make_sale(1),
        make_sale(1),
        make_sale(1, unit_net=None),
        make_sale(1, vat_rate=None, unit_gross=5.4),
    ]
    expected = [
        (1, JANUARY, None, 1, 5.0, 5.4, 0.4),
        (1, JANUARY, 23.0, 2, 10.0, 12.3, 2.3),
    ]
    assert run("vat_summary", sales) == expected


def test_rolling_turnover(run):
    sales = [
        *make_daily_sales(1, [25], unit_net=1.0),
        *make_daily_sales(1, [26], unit_net=2.0),
        *make_daily_sales(1, [1], 2, unit_net=4.0),
    ]
    assert run("rolling_turnover", sales) == [
        (1, day(25), 1.0, 1.0, 1, 1.0, None),
        (1, day(26), 2.0, 3.0, 2, 3.0, None),
        (1, FEBRUARY, 4.0, 6.0, 2, 4.0, 1.0),
    ]


def test_like_for_like_growth(run):
    sales = make_daily_sales(1, range(1, 16)) + make_daily_sales(
        1, range(1, 21), 2, unit_net=6.0
    )
    sales += make_daily_sales(2, range(1, 15)) + make_daily_sales(2, range(1, 21), 2)
    assert run("like_for_like_growth", sales) == [
        ("North", FEBRUARY, 1, 120.0, 75.0, 20, 15, 1.2)
    ]


def test_format_productivity(run):
    shops = [shop(1, sales_area=50.0, tills=1), shop(2, sales_area=0.0, tills=3)]
    sales = [*make_daily_sales(1, [2, 3]), make_sale(2, quantity=4.0)]
    assert run("format_productivity", sales, shops=shops) == [
        ("North", "Mini", 3, 30.0, 10.0, 0.1, 6.0, None)
    ]


def test_completeness_matrix(run):
    sales = [
        *make_daily_sales(1, [1, 31]),
        *make_daily_sales(2, [31]),
        *make_daily_sales(2, [1], unit_gross=10_000.0),
        *make_daily_sales(9, [2]),
    ]
    assert run("completeness_matrix", sales, "shop_id d01 d02 d31") == [
        (1, 1, None, 1),
        (2, 0, None, 1),
    ]


def test_calendar_completeness(run):
    shops = [
        shop(1, joined_on=day(10), left_on=day(12)),
        shop(1, joined_on=day(12), left_on=day(13)),
    ]
    shops.append(shop(2, joined_on=FEBRUARY, left_on=MARCH))
    assert run(
        "calendar_completeness", make_daily_sales(1, [9, 10, 13, 13, 14]), shops=shops
    ) == [
        ("North", 1, JANUARY, 4, 2, 0.5),
        ("North", 2, FEBRUARY, 29, 0, 0.0),
        ("North", 2, MARCH, 1, 0, 0.0),
    ]


def test_promo_window_sales(run):
    sales = make_daily_sales(1, [4, 5, 9, 9, 10]) + make_daily_sales(2, [10])
    promotions = [make_promotion(valid_from=day(5), valid_to=day(9))]
    assert run(
        "promo_window_sales",
        sales,
        "shop_id sale_date unit_gross sold",
        promotions=promotions,
    ) == [
        (1, day(5), 6.15, True),
        (1, day(9), 6.15, True),
        (1, day(9), 6.15, True),
        (2, None, None, False),
    ]


@pytest.mark.parametrize(
    "tolerance, counts", [(0, (1, 2, 2, 0.6)), (10, (3, 1, 1, 0.8))]
)
def test_promo_price_compliance(run, tolerance, counts):
    sales = [
        make_sale(1, unit_gross=price)
        for price in (6.04, 6.05, 6.154, 6.25, 6.26, None)
    ] + make_daily_sales(2, [1], 2)
    columns = "shop_id lines_at lines_below lines_above kept_share"
    options = {"tolerance_cents": tolerance}
    result = run(
        "promo_price_compliance",
        sales,
        columns,
        options,
        promotions=[make_promotion()] * 2,
    )
    assert result == [(1, *counts), (2, 0, 0, 0, None)]


def test_promo_uplift(run):
    sales = (
        make_daily_sales(1, [5, 6], quantity=2.0)
        + make_daily_sales(1, [19], ean="5")
        + make_daily_sales(1, [20, 21, 22], quantity=3.0)
    )
    promotions = [make_promotion(valid_from=day(20), valid_to=day(21))]
    assert run("promo_uplift", sales, promotions=promotions) == [
        ("North", 17, day(20), day(21), 6.0, 2.0, 2, 2, 3.0)
    ]


def test_promo_discount_depth(run):
    sales = (
        make_daily_sales(1, [1], unit_gross=1.0)
        + make_daily_sales(1, [2], unit_gross=8.0)
        + make_daily_sales(2, [31], unit_gross=4.0)
    )
    promotions = [
        make_promotion(valid_from=FEBRUARY, shelf_gross=price) for price in (6.0, 7.0)
    ]
    result = run(
        "promo_discount_depth",
        sales + make_daily_sales(3, [1], 2),
        "shop_id discount_pct",
        promotions=promotions,
    )
    assert result == [(1, 25.0), (2, -50.0)]


def test_promo_price_overruns_ignore_shops_with_unchanged_price(run):
    sales = (
        make_daily_sales(1, [4], unit_gross=7.0)
        + make_daily_sales(1, [9, 10, 23, 24])
        + make_daily_sales(2, [4, 9, 10])
    )
    promotions = [make_promotion(valid_from=day(5), valid_to=day(9))]
    assert run(
        "promo_price_overruns", sales, "shop_id lines days_over", promotions=promotions
    ) == [(1, 2, 14)]


def test_product_sales(run):
    sales = [
        make_sale(1, quantity=3.0, unit_gross=6.0),
        make_sale(2, ean=" 017", quantity=-1.0, unit_gross=6.0),
    ]
    result = run("product_sales", [*sales, make_sale(1, ean="x")])
    assert result == [("North", JANUARY, 17, 2, 2, 3.0, 6.0, 12.0, 10.0, 50.0)]


def test_top_products(run):
    sales = [make_sale(1, ean=ean) for ean in ("9", "8", "30", "030")]
    assert run("top_products", sales, options={"list_length": 2}) == [
        (1, 1, 30, 10.0, 50.0),
        (1, 2, 8, 5.0, 25.0),
    ]


def test_below_cost_sales(run):
    sales = [
        make_sale(1, unit_net=2.99, quantity=2.0),
        *make_daily_sales(1, [9], unit_net=3.0),
        make_sale(1, quantity=-1.0),
    ]
    assert run("below_cost_sales", sales) == [(1, 17, 1, 2.0, 0.02, day(2))]


def test_assortment_gaps(run):
    sales = [
        make_sale(1),
        make_sale(2),
        make_sale(3),
        make_sale(3, ean="5"),
        make_sale(4, ean="5"),
        make_sale(4, quantity=-1.0),
    ]
    assert run("assortment_gaps", sales) == [("North", 4, 17, 3, 0.75)]


def test_price_changes(run):
    sales = make_daily_sales(1, [2, 3, 20], unit_gross=4.0) + make_daily_sales(
        1, [20], unit_gross=5.0
    )
    assert run("price_changes", sales) == [(1, 17, day(20), 5.0, day(3), 4.0, 25.0)]


def test_shop_price_index(run):
    sales = [
        make_sale(1, unit_gross=3.0, quantity=2.0),
        make_sale(2, unit_gross=4.0),
        make_sale(3, unit_gross=6.0),
    ]
    result = run(
        "shop_price_index",
        [*sales, make_sale(1, ean="5"), make_sale(4, ean="5")],
        "shop_id products price_index",
    )
    assert result == [(1, 1, 75.0), (2, 1, 100.0), (3, 1, 150.0)]


def test_price_elasticity(run):
    demand = [
        {"unit_gross": 1.0, "quantity": 8.0},
        {"unit_gross": 2.0, "quantity": 2.0},
    ] * 15
    sales = [make_sale(1, **point) for point in demand] + [
        make_sale(1, ean="5", **point) for point in demand[1:]
    ]
    assert run("price_elasticity", sales) == [
        (17, 30, approx(-2), approx(math.log(8)), approx(1))
    ]


def test_sales_file_audit(run):
    records = (
        "1,17,1,23,3,6.15,5,2024-02-29",
        "2,17,1,23,3,6.15,5,",
        "3,17,1,23,3,6.15,5,2023-02-29",
    )
    sales_files = [
        make_archived_file("a.csv", *records),
        make_archived_file("b.csv"),
        make_archived_file("c.CSV", *records),
        make_archived_file("d.csv", header=""),
    ]
    assert run("sales_file_audit", sales_files=sales_files) == [
        ("a.csv", "loaded", 2, 1, 2, day(29, 2), day(29, 2)),
        ("b.csv", "loaded", 0, 0, 0, None, None),
        ("c.CSV", "skipped", 0, 0, 0, None, None),
        ("d.csv", "rejected", 0, 0, 0, None, None),
    ]


def test_registry_audit(run):
    shops = [
        shop(1, company="", left_on=date(2020, 1, 1)),
        shop(2),
        shop(2, left_on=date(2019, 12, 31)),
        shop(None),
    ]
    assert run(
        "registry_audit",
        columns="issue shop_id",
        shops=[*shops, shop(None, joined_on=None)],
    ) == [
        ("left_before_joined", 2),
        *[("missing_id", None)] * 2,
        ("missing_join_date", None),
        *[("repeated_id", 2)] * 2,
    ]


def test_sales_anomalies(run):
    sales = [
        make_sale(1, unit_gross=10_000.0),
        make_sale(1, unit_gross=9999.99),
        make_sale(9, quantity=2000.0),
    ]
    assert run("sales_anomalies", sales, "company shop_id gross_total") == [
        (None, 9, 12300.0),
        ("North", 1, 10000.0),
    ]


def test_anomaly_summary(run):
    sales = [
        make_sale(1),
        make_sale(1, unit_gross=10_000.0),
        *make_daily_sales(1, [3], unit_gross=20_000.01),
        make_sale(2, unit_gross=9999.99),
    ]
    assert run("anomaly_summary", sales) == [(1, 3, 2, 30000.01, 20000.01, 1)]


def test_sales_quality_profile(run):
    sales = [
        make_sale(1),
        make_sale(1, source_file="again.csv"),
        make_sale(1, sale_date=None, ean="1" * 19, vat_rate=None),
    ]
    sales += [
        make_sale(1, ean="1" * 18, unit_gross=6.16, quantity=0.0),
        make_sale(1, unit_gross=6.18, quantity=-1.0),
    ]
    assert run("sales_quality_profile", sales) == [(1, 5, 1, 1, 1, 1, 1, 1)]


def test_sales_outside_membership(run):
    shops = [shop(1, joined_on=day(5), left_on=day(9)), shop(2, company=None)]
    sales = [
        *make_daily_sales(1, [4, 5, 9, 10]),
        make_sale(1, sale_date=None),
        make_sale(2),
        make_sale(9, sale_date=None),
    ]
    assert run("sales_outside_membership", sales, shops=shops) == [
        (1, "not_member", 2, 10.0, day(4), day(10)),
        (2, "no_company", 1, 5.0, day(2), day(2)),
        (9, "unknown_shop", 1, 5.0, None, None),
    ]


def test_price_outliers(run):
    prices = [1.99, 2.0, *[5.0] * 8, *[7.0] * 8, 18.0, 18.01]
    sales = [make_sale(1, unit_gross=price) for price in prices] + [
        make_sale(1, ean="5", unit_gross=p) for p in prices[:-1]
    ]
    assert run("price_outliers", sales, "product unit_gross median_gross") == [
        (17, 1.99, 6.0),
        (17, 18.01, 6.0),
    ]


def test_turnover_outliers(run):
    net_totals = [95.0, *[99.0] * 6, *[101.0] * 6, 105.01]
    sales = [
        make_sale(1, sale_date=day(day_of_month), unit_net=net)
        for day_of_month, net in enumerate(net_totals, start=1)
    ]
    sales += [line | {"shop_id": 2} for line in sales[1:]]
    assert run("turnover_outliers", sales) == [(1, day(14), 105.01, 100.0, 1.0, "high")]


def test_turnover_from_files(run):
    line = "1,17,1,23,3,6.15,5,2024-01-02"
    anomaly = "1,17,1,23,3,10000,5,2024-01-02"
    sales_files = [
        make_archived_file("2.csv", line, line),
        make_archived_file("b.csv", line, anomaly),
        make_archived_file("c.csv", anomaly),
    ]
    export_lines = ["header", "1,A,North,Mini,,,,2020-01-01,,,,,"]
    registry = [
        {"file_name": "shops.csv", "line_no": n, "line": text}
        for n, text in enumerate(export_lines, start=1)
    ]
    assert run(
        "turnover_from_files", sales_files=sales_files, registry_csv=registry
    ) == [
        ("2.csv", "North", 1, day(2), 6.0, 12.3, 10.0),
        ("b.csv", "North", 1, day(2), 3.0, 6.15, 5.0),
    ]


def test_turnover_as_of_company(run):
    updates = [
        edit(1, datetime(2024, 1, 3, 23, 59), 1, company="South"),
        edit(2, datetime(2024, 1, 4), 1, removed=True),
    ]
    result = run(
        "turnover_as_of_company",
        make_daily_sales(1, [2, 3, 4]),
        shops=[shop(1)] * 2,
        shop_updates=updates * 2,
    )
    assert result == [
        (1, day(2), "North", 5.0),
        (1, day(3), "South", 5.0),
        (1, day(4), None, 5.0),
    ]


def test_settled_turnover(run):
    sales = make_daily_sales(1, [2, 2, 3]) + make_daily_sales(
        1, [2, 2, 3], source_file="copy.csv"
    )
    result = run(
        "settled_turnover",
        sales,
        shops=[shop(1)] * 2,
        resent_sales=make_daily_sales(1, [3], unit_net=4.0),
    )
    assert result == [(1, day(2), "North", 10.0), (1, day(3), "North", 4.0)]


def test_stream_daily_turnover(run):
    sales = [
        make_sale(1),
        make_sale(1, received_at=datetime(2030, 1, 1), unit_cost=None),
        make_sale(1, unit_gross=10_000.0),
        make_sale(9),
    ]
    assert run("stream_daily_turnover", sales) == [
        ("North", 1, day(2), 3.0, 12.3, 10.0)
    ]


def test_stream_promo_breaches(run):
    promotions = [
        make_promotion(),
        make_promotion(valid_from=day(10), valid_to=day(12), shelf_gross=6.14),
    ]
    sales = (
        make_daily_sales(1, [9, 10, 13])
        + make_daily_sales(1, [12], unit_gross=6.144)
        + make_daily_sales(1, [11], quantity=-1.0)
    )
    assert run("stream_promo_breaches", sales, promotions=promotions) == [
        ("North", 1, 17, day(10), 1.0, 6.15, 6.14)
    ]
