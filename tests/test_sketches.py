"""Check that the approximate jobs stay within their documented error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    read_output,
    collect_sorted_rows,
    run_sql,
    make_sale,
    get_sample_tables_dir,
    write_tables,
)
from tillbook import jobs
from tillbook.definitions import load_sql_definition
from tillbook.operators import sketches


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "crowded"])
def tables(request, awkward_tables, tmp_path_factory):
    if request.param != "crowded":
        return (
            awkward_tables
            if request.param == "awkward"
            else get_sample_tables_dir(request.param)
        )
    # Shop, price and product cardinalities exceed what the sketches can represent exactly.
    rng = random.Random(3)
    products = (
        rng.choice([1, int(rng.paretovariate(0.5)), rng.randrange(10**6)])
        for _ in range(90_000)
    )
    lines = [
        make_sale(rng.randrange(50_000), ean=str(product), unit_gross=rng.uniform(1, 9))
        for product in products
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), shop_sales=lines)


@pytest.fixture(scope="module")
def lines(tables):
    source_sql = f"FROM ({load_sql_definition('valid_lines')}) WHERE product IS NOT NULL AND sale_date IS NOT NULL"
    return run_sql(
        f"SELECT shop_id, product, sale_date, month, quantity, unit_gross {source_sql}",
        tables,
    ).to_pylist()


def test_product_reach(spark, tables, lines):
    shop_ids = defaultdict(list)
    for line in lines:
        if (line["quantity"] or 0) > 0:
            for period in (f"{line['month']:%Y-%m}", "all"):
                shop_ids[line["product"], period].append(line["shop_id"])
    rows = jobs.approx_product_reach(spark, tables).collect()
    assert sorted((row.product, row.period) for row in rows) == sorted(shop_ids)
    for row in rows:
        assert row.lines == len(shop_ids[row.product, row.period])
        assert row.shops == pytest.approx(
            len(set(shop_ids[row.product, row.period])), rel=0.04
        )


def test_stored_sketches_estimate_reach_for_any_month_range(spark, tmp_path):
    sales = [
        make_sale(shop_id, sale_date=day(1, month))
        for month in (1, 2, 3)
        for shop_id in range(month, month + 4)
    ]
    jobs.approx_product_reach(
        spark, write_tables(tmp_path, shop_sales=sales), tmp_path / "out"
    )
    sketches_df = read_output(spark, tmp_path, "out/tables/product_reach_sketches")
    assert collect_sorted_rows(
        sketches.estimate_reach(sketches_df.filter(F.col("month") >= day(1, 2)))
    ) == [(17, 8, 5)]


def test_price_quantiles(spark, tables, lines):
    prices = defaultdict(list)
    for line in lines:
        if (line["unit_gross"] or 0) > 0:
            prices[line["product"], line["month"]].append(line["unit_gross"])
    rows = jobs.approx_price_quantiles(spark, tables).collect()
    assert sorted((row.product, row.month) for row in rows) == sorted(prices)
    for row in rows:
        sorted_prices = sorted(prices[row.product, row.month])
        assert row.lines == len(sorted_prices) and row.p10 <= row.p50 <= row.p90
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = math.floor((quantile - 0.005) * row.lines)
            max_rank = math.ceil((quantile + 0.005) * row.lines)
            assert price in sorted_prices[max(min_rank, 1) - 1 : max_rank]


def test_frequent_products(spark, tables, lines):
    weekly_counts = defaultdict(Counter)
    for line in lines:
        weekly_counts[line["sale_date"] - timedelta(line["sale_date"].weekday())][
            line["product"]
        ] += 1
    totals = {week: counts.total() for week, counts in weekly_counts.items()}
    rows = jobs.approx_frequent_products(spark, tables).collect()
    frequent = {
        (week, product)
        for week in weekly_counts
        for product, n in weekly_counts[week].items()
        if n > 0.005 * totals[week]
    }
    assert frequent <= {(row.week, row.product) for row in rows}
    for row in rows:
        exact_count = weekly_counts[row.week][row.product]
        assert row.week_lines == totals[row.week]
        assert (
            exact_count >= 0.004 * row.week_lines
            and abs(row.lines - exact_count) <= 0.0005 * row.week_lines
        )
