"""Tests for the segmentation, departure risk, format and anomaly models: held-out accuracy and very small inputs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    sort_rows,
    read_output,
    collect_sorted_rows,
    run_sql,
    make_sale,
    get_sample_tables_dir,
    shop,
    write_tables,
)
from tillbook import jobs
from tillbook.models import departures, formats, line_scores, segments
from tillbook.sources.tables import read_sales, read_shops

UNIQUE_SHOPS = "(FROM shops QUALIFY count(shop_id) OVER (PARTITION BY shop_id) = 1)"


def collect_sql_rows(query, tables_dir):
    return sort_rows(row.values() for row in run_sql(query, tables_dir).to_pylist())


def test_segments_are_compact_and_shops_are_assigned_to_nearest_centroid(
    spark, tmp_path
):
    tables_dir = get_sample_tables_dir("sf0.01")
    result_df = jobs.shop_segments(spark, tables_dir, tmp_path)
    weekday_shares_sql = ", ".join(
        f"count(*) FILTER (isodow(sale_date) = {n}) / count(sale_date)"
        for n in range(1, 8)
    )
    query = f"SELECT shop_id, count(sale_date) AS n, {weekday_shares_sql} FROM shop_sales GROUP BY 1 HAVING n >= 100"
    profiles = collect_sql_rows(query, tables_dir)
    assert collect_sorted_rows(result_df.drop("segment")) == profiles
    features = np.array(profiles)[:, 2:]
    labels = np.array(collect_sorted_rows(result_df, "shop_id", "segment"))[:, 1]
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.15 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = collect_sorted_rows(
        read_output(spark, tmp_path, "tables/segment_centres")
    )
    assert np.array(stored_centroids)[:, 2:] == pytest.approx(centroids)


def test_handles_fewer_distinct_profiles_than_segments(spark):
    lines = [
        make_sale(shop_id, sale_date=day(1 + shop_id % 2))
        for shop_id in range(4)
        for _ in range(100)
    ]
    lines += [make_sale(9)] * 99 + [make_sale(9, sale_date=None)]
    result_df = segments.with_segments(
        segments.build_weekly_profiles(create_df(spark, "shop_sales", lines))
    )
    assert collect_sorted_rows(result_df, "shop_id", "segment") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_departure_risk_ranks_held_out_shops_and_is_calibrated(spark, tmp_path):
    tables_dir = get_sample_tables_dir("sf0.1")
    rows = collect_sorted_rows(jobs.shop_departure_risk(spark, tables_dir, tmp_path))
    not_null_filter = (
        "joined_on IS NOT NULL AND company IS NOT NULL AND shop_format IS NOT NULL"
    )
    labels = collect_sql_rows(
        f"SELECT shop_id, left_on IS NOT NULL FROM {UNIQUE_SHOPS} WHERE {not_null_filter}",
        tables_dir,
    )
    assert [row[:2] for row in rows] == labels
    _, departed, risk = np.array(rows).T
    auc = (np.sign(risk[departed == 1, None] - risk[departed == 0]).mean() + 1) / 2
    assert auc > 0.75 and risk.mean() == pytest.approx(departed.mean(), abs=0.02)
    metrics = read_output(spark, tmp_path, "tables/departure_risk_quality").first()
    assert tuple(metrics) == pytest.approx(
        (len(rows), auc, risk.mean(), departed.mean())
    )


def test_departure_risk_has_no_label_leakage(spark):
    shops_df = read_shops(spark, get_sample_tables_dir("sf0.01"))
    departed_shop = (
        departures.predict_departure_risks(shops_df, day(31, 3))
        .filter("departed")
        .orderBy("shop_id")
        .first()
    )
    is_target_shop = F.col("shop_id") == departed_shop.shop_id
    flipped_label_df = shops_df.withColumn(
        "left_on", F.when(~is_target_shop, F.col("left_on"))
    )
    assert departures.predict_departure_risks(flipped_label_df, day(31, 3)).filter(
        is_target_shop
    ).first().risk == pytest.approx(departed_shop.risk)


@pytest.mark.parametrize(
    "left_on", [[None], [day(1)] * 6, [None, day(1)], [None, day(1)] * 6]
)
def test_departure_risk_is_in_range_for_small_registries(spark, left_on):
    shops_df = create_df(
        spark,
        "shops",
        [
            shop(n, left_on=departure_date, tills=-n)
            for n, departure_date in enumerate(left_on)
        ],
    )
    risks = [
        row.risk
        for row in departures.predict_departure_risks(shops_df, day(31, 3)).collect()
    ]
    assert len(risks) == len(left_on) and all(0 < risk < 1 for risk in risks)


def test_formats_are_predicted_for_held_out_shops(spark, tmp_path):
    tables_dir = get_sample_tables_dir("sf0.1")
    rows = collect_sorted_rows(jobs.predict_shop_format(spark, tables_dir, tmp_path))
    assert [row[:2] for row in rows] == collect_sql_rows(
        f"SELECT shop_id, shop_format FROM {UNIQUE_SHOPS}", tables_dir
    )
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}
    is_correct = [
        actual == predicted for _, actual, predicted in rows if actual is not None
    ]
    assert np.mean(is_correct) > 0.85
    metrics = read_output(spark, tmp_path, "tables/format_prediction_quality").first()
    assert tuple(metrics) == pytest.approx((len(is_correct), np.mean(is_correct)))


def test_format_prediction_has_no_label_leakage(spark):
    invalid_shops = [shop(None), shop(9), shop(9)]
    depot = shop(1, shop_format="Depot", sales_area=900.0)
    unlabelled_shop = shop(2, shop_format=None)
    one_label_df = formats.predict_formats(
        create_df(spark, "shops", [depot, unlabelled_shop, *invalid_shops])
    )
    assert collect_sorted_rows(one_label_df) == [(1, "Depot", None), (2, None, "Depot")]
    two_labels_df = formats.predict_formats(
        create_df(spark, "shops", [depot, shop(2, sales_area=0.0, tills=-3)])
    )
    assert collect_sorted_rows(two_labels_df) == [
        (1, "Depot", "Mini"),
        (2, "Mini", "Depot"),
    ]
    assert collect_sorted_rows(
        formats.predict_formats(create_df(spark, "shops", [unlabelled_shop]))
    ) == [(2, None, None)]


def test_flags_injected_anomalies_but_not_shop_biases(spark, tmp_path):
    rng = random.Random(4)

    def generate_sale(shop_id, product, quantity=1.0, price=1.0, cost=1.0, **overrides):
        base_net = 2.0 * product * rng.uniform(0.95, 1.05) * (2 if shop_id == 1 else 1)
        base_quantity = (
            rng.randint(1, 4)
            * (100 if shop_id == 2 else 1)
            * (200 if product == 3 else 1)
        )
        prices = {
            "unit_net": base_net * price,
            "unit_gross": base_net * price * 1.23,
            "unit_cost": 1.5 * product * cost,
        }
        return (
            make_sale(
                shop_id, ean=str(product), quantity=base_quantity * quantity, **prices
            )
            | overrides
        )

    # Synthetic anomalies. Each line's source_file is set to its expected reason.
    anomalies = {
        "high_quantity": {"quantity": 300.0},
        "high_price": {"price": 10.0, "cost": 10.0},
        "low_price": {"price": 0.1, "cost": 0.1},
        "low_margin": {"cost": 10.0},
        "high_margin": {"cost": 0.0},
    }
    lines = [
        generate_sale(shop_id, rng.randint(1, 10))
        for shop_id in range(1, 21)
        for _ in range(200)
    ]
    lines += [
        generate_sale(5, 7, source_file=reason, **multipliers)
        for reason, multipliers in anomalies.items()
    ]
    lines += [
        generate_sale(6, 4000),
        generate_sale(6, 1, ean=None),
        generate_sale(6, 1, quantity=-1.0),
    ]
    scored_df = jobs.learned_line_anomalies(
        spark, write_tables(tmp_path, shop_sales=lines)
    )
    assert collect_sorted_rows(
        scored_df.filter("is_unusual"), "source_file", "reason"
    ) == sorted(zip(anomalies, anomalies))


def test_rare_product_price_uses_fallback_baseline_or_is_marked_unscored(spark):
    def score_sales(lines):
        sales_df = create_df(spark, "shop_sales", lines)
        baselines = line_scores.compute_product_baselines(sales_df)
        return line_scores.score_lines(
            sales_df, baselines, line_scores.compute_shop_biases(sales_df, baselines)
        )

    common_lines = [
        make_sale(1),
        make_sale(1, ean="18", unit_cost=30.0, unit_net=50.0, unit_gross=61.5),
    ] * 20
    rare_lines = [
        make_sale(1, ean="1"),
        make_sale(1, ean="2", unit_gross=61.5),
        make_sale(1, ean="3", unit_cost=None),
    ]
    scored_df = score_sales(common_lines + rare_lines).filter(
        "length(ean) = 1 AND price_z IS NOT NULL"
    )
    expected = [
        ("1", "cost", None),
        ("2", "cost", "high_price"),
        ("3", "network", None),
    ]
    assert collect_sorted_rows(scored_df, "ean", "price_basis", "reason") == expected
    assert collect_sorted_rows(
        score_sales(rare_lines[:1]), "price_basis", "price_z"
    ) == [("not_judged", None)]


def test_every_edge_case_line_gets_one_finite_score(spark, awkward_tables):
    sales_df = read_sales(spark, awkward_tables)
    scored_df = jobs.learned_line_anomalies(spark, awkward_tables)
    assert collect_sorted_rows(scored_df, *sales_df.columns) == collect_sorted_rows(
        sales_df
    )
    assert all(
        0 <= score < math.inf for (score,) in scored_df.select("score").collect()
    )


def test_model_detects_fixed_threshold_anomalies_with_low_overall_flag_rate(spark):
    scored_df = jobs.learned_line_anomalies(spark, get_sample_tables_dir("sf0.01"))
    flag_rate = F.avg(F.col("is_unusual").cast("int"))
    assert (
        scored_df.filter("unit_gross * quantity >= 10000").agg(flag_rate).first()[0]
        > 0.9
    )
    assert scored_df.agg(flag_rate).first()[0] < 0.02


def test_models_handle_registry_edge_cases(spark, awkward_tables):
    assert all(
        0 <= row.risk <= 1
        for row in jobs.shop_departure_risk(spark, awkward_tables).collect()
    )
    assert all(
        row.predicted_format is not None
        for row in jobs.predict_shop_format(spark, awkward_tables).collect()
    )
