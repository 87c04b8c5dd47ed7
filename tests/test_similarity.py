"""Peer search and mirrored feed detection, checked against brute-force pairwise comparison of shops."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    make_sale,
    get_sample_tables_dir,
)
from tillbook import jobs
from tillbook.definitions import load_sql_definition
from tillbook.models import mirrors, peers
from tillbook.plans import gap_codes
from tillbook.plans.components import connected_components
from tillbook.plans.sets import ShopSets


def jaccard(left, right):
    return len(left & right) / len(left | right)


def create_sales_df(spark, items_by_shop):
    lines = [
        make_sale(shop_id, ean=str(item))
        for shop_id, items in items_by_shop.items()
        for item in items
    ]
    return create_df(spark, "shop_sales", lines + lines[::7])


def query_sets(query, tables):
    sets_by_shop = defaultdict(set)
    for row in run_sql(query, tables).to_pylist():
        shop_id, *member = row.values()
        sets_by_shop[shop_id].add(tuple(member))
    return sets_by_shop


def reference_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_feed_groups(feeds, threshold_pct=70):
    edges = [
        (left, right)
        for left, right in itertools.combinations(feeds, 2)
        if feeds[left]
        and len(feeds[left] & feeds[right]) * 100
        >= len(feeds[left] | feeds[right]) * threshold_pct
    ]
    group_by_shop = reference_components(edges)
    degree = Counter(itertools.chain(*edges))
    sizes = Counter(group_by_shop.values())
    return sort_rows(
        (shop_id, group, sizes[group], degree[shop_id])
        for shop_id, group in group_by_shop.items()
    )


def assert_good_peers(result, assortments):
    peers_by_shop = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: row.rank):
        peers_by_shop[row.shop_id].append(row)
    for shop_id, rows in peers_by_shop.items():
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1)) and len(
            rows
        ) <= 5
        assert len({shop_id, *(row.peer_id for row in rows)}) == len(rows) + 1
        assert rows == sorted(rows, key=lambda row: (-row.jaccard, row.peer_id))
        assert all(
            0 < row.jaccard == jaccard(assortments[shop_id], assortments[row.peer_id])
            for row in rows
        )
    top_scores = {
        shop_id: sorted(
            jaccard(items, peer_items)
            for peer, peer_items in assortments.items()
            if peer != shop_id
        )[-5:]
        for shop_id, items in assortments.items()
    }
    assert set(peers_by_shop) == {
        shop_id for shop_id, scores in top_scores.items() if any(scores)
    }
    assert sum(
        row.jaccard for rows in peers_by_shop.values() for row in rows
    ) >= 0.9 * sum(map(sum, top_scores.values()))


@pytest.mark.parametrize("array_limit", [None, 70, 4096])
def test_overlaps_are_exact_for_packed_and_unpacked_sets(spark, array_limit):
    rng = random.Random(array_limit)
    by_shop = {
        shop_id: set(rng.sample(range(-200, 200), size))
        for shop_id, size in enumerate([1, 2, 9, 70, 71, 390])
    }
    members = [
        (shop_id, member) for shop_id, items in by_shop.items() for member in items
    ]
    sets = ShopSets.of(
        spark.createDataFrame(members * 2, "shop_id long, member long"), hashes=1
    )
    if array_limit:
        sets = sets.packed(array_limit)
        assert sets.arrays.agg(F.max(F.size("members"))).first()[0] <= array_limit
    pairs = list(itertools.permutations(by_shop, 2))
    sizes = [
        (a, b, len(by_shop[a] & by_shop[b]), len(by_shop[a] | by_shop[b]))
        for a, b in pairs
    ]
    result = sets.overlaps(spark.createDataFrame(pairs, "shop_id long, peer_id long"))
    assert collect_sorted_rows(result) == [row for row in sizes if row[2]]


def test_packed_set_uses_about_one_byte_per_member(spark):
    df = spark.range(30_000).selectExpr(
        "id % 100 AS shop_id", "xxhash64(pmod(hash(id), 3000)) AS member"
    )
    sets = ShopSets.of(df, hashes=1).packed()
    assert sets.arrays.toArrow()["members"].nbytes < 1.3 * sets.members.count()


def test_delta_encoding_preserves_deltas_of_every_width(spark):
    rng = random.Random(3)
    pool = [
        *range(1, 300),
        *(128**width + offset for width in range(2, 6) for offset in (-1, 0, 1)),
    ]
    pairs = [
        [sorted(rng.sample(pool, rng.choice([1, 2, 150, len(pool)]))) for _ in range(2)]
        for _ in range(700)
    ]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a array<long>, b array<long>",
    )
    result = gap_codes.count_intersection(
        gap_codes.delta_encode(gap_codes.delta_encode(df.coalesce(1), "a"), "b"),
        "a",
        "b",
        "both",
    )
    assert collect_sorted_rows(result) == [
        (n, len({*a} & {*b})) for n, (a, b) in enumerate(pairs)
    ]


def test_final_peer_search_pass_skips_already_compared_pairs(spark, monkeypatch):
    rng = random.Random(11)
    by_shop = {n: set(rng.sample(range(n, n + 60), 30)) for n in range(300)}
    pair_counts = []
    original_overlaps = ShopSets.overlaps

    def counting_overlaps(sets, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(sets, pairs)

    monkeypatch.setattr(ShopSets, "overlaps", counting_overlaps)
    assert_good_peers(
        peers.find_nearest_peers(create_sales_df(spark, by_shop)), by_shop
    )
    assert pair_counts[-1] < pair_counts[1] / 3


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-2000, 2000), 900)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[301:600]),
    ]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(200)] + edges[:5]
    result = connected_components(
        spark.createDataFrame(edges, "one long, other long"), "one", "other"
    )
    assert collect_sorted_rows(result) == sorted(reference_components(edges).items())


@pytest.mark.parametrize(
    "seed, percent", [(1, 70), (2, 70), (3, 51), (4, 90), (5, 100)]
)
def test_mirrored_groups_match_brute_force_across_feed_sizes(spark, seed, percent):
    rng = random.Random(seed)
    feeds = []
    for size in [1, 2, 3, 4, 6, 8, 11, 15, 16, 23, 31, 33, 45, 64, 100]:
        feed = set(rng.sample(range(300), size))
        for _ in range(10):
            feeds.append(feed)
            retained_items = rng.sample(
                sorted(feed), max(1, len(feed) - rng.randint(0, (size + 2) // 4))
            )
            feed = {
                *retained_items,
                *rng.sample(range(300), rng.randint(0, (size + 2) // 4)),
            }
    by_shop = dict(zip(rng.sample(range(1000), len(feeds)), feeds))
    groups = mirrors.find_mirrored_groups(create_sales_df(spark, by_shop), percent)
    assert collect_sorted_rows(groups) == reference_feed_groups(by_shop, percent)


def test_feeds_at_threshold_are_linked_when_sharing_only_most_frequent_lines(spark):
    by_shop = {}
    for scale in range(1, 16):
        start, shop_id = scale * 1000, scale * 10
        by_shop[shop_id] = set(range(start, start + 10 * scale))
        by_shop[shop_id + 1] = set(range(start, start + 7 * scale))
        by_shop[shop_id + 2] = set(range(start + 3 * scale + 1, start + 10 * scale))
    expected = [
        (scale * 10 + n, scale * 10, 2, 1) for scale in range(1, 16) for n in (0, 1)
    ]
    assert (
        collect_sorted_rows(
            mirrors.find_mirrored_groups(create_sales_df(spark, by_shop))
        )
        == expected
    )


@pytest.mark.parametrize(
    "shift", [0, 6, 20], ids=["one feed", "two feeds 80% alike", "two feeds half alike"]
)
def test_near_duplicate_feeds_avoid_all_pairs_comparison(spark, monkeypatch, shift):
    by_shop = {
        n: {*range(n % 2 * shift, n % 2 * shift + 60), 1000 + n} for n in range(300)
    }
    pair_counts = []
    original_overlaps = ShopSets.overlaps

    def counting_overlaps(sets, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(sets, pairs)

    monkeypatch.setattr(ShopSets, "overlaps", counting_overlaps)
    assert collect_sorted_rows(
        mirrors.find_mirrored_groups(create_sales_df(spark, by_shop))
    ) == reference_feed_groups(by_shop)
    assert sum(pair_counts) < 4 * len(by_shop)


def test_incomplete_lines_are_excluded_from_feeds(spark):
    null_overrides = [
        {"ean": None},
        {"quantity": None},
        {"unit_gross": None},
        {"sale_date": None},
    ]
    lines = [
        make_sale(shop_id, **override)
        for shop_id in (1, 2, 3)
        for override in null_overrides
    ] + [make_sale(3), make_sale(4, unit_cost=1.0)]
    assert collect_sorted_rows(
        mirrors.find_mirrored_groups(create_df(spark, "shop_sales", lines))
    ) == [(3, 3, 2, 1), (4, 3, 2, 1)]


def test_mirrored_groups_on_sample_tables(spark):
    tables = get_sample_tables_dir("sf0.01")
    columns = ", ".join(mirrors.FEED_COLUMNS)
    feeds = query_sets(
        f"FROM (SELECT shop_id, {columns} FROM shop_sales) WHERE COLUMNS(*) IS NOT NULL",
        tables,
    )
    assert (
        collect_sorted_rows(jobs.mirrored_feed_groups(spark, tables))
        == reference_feed_groups(feeds)
        != []
    )


def test_peers_for_identical_isolated_and_clustered_shops(spark):
    rng = random.Random(7)
    by_shop = {shop_id: {1, 2, 3} for shop_id in range(100)}
    ranges = [range(start, start + 70) for start in range(0, 450, 50)]
    by_shop |= {
        shop_id: {1, *rng.sample(ranges[shop_id % 9], 25)}
        for shop_id in range(100, 300)
    }
    by_shop |= {300: {9000}, 301: {7000}, 302: set(range(5000, 7001))}
    assert_good_peers(
        peers.find_nearest_peers(create_sales_df(spark, by_shop)), by_shop
    )


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_peers_approximate_exact_nearest_neighbors(spark, awkward_tables, scale):
    tables = awkward_tables if scale == "awkward" else get_sample_tables_dir(scale)
    assortment_sql = f"SELECT shop_id, product FROM ({load_sql_definition('all_lines')}) WHERE quantity > 0 AND product IS NOT NULL"
    assert_good_peers(
        jobs.similar_shops(spark, tables), query_sets(assortment_sql, tables)
    )


def test_peers_approximate_exact_nearest_neighbors_for_10k_shops(spark):
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(10_000, 4)) @ rng.normal(size=(4, 600)) / 2 - np.log(
        np.arange(1, 601)
    )
    is_sold = np.argsort(
        np.argsort(-logits - rng.gumbel(size=logits.shape))
    ) < rng.integers(10, 50, (10_000, 1))
    lines = spark.createDataFrame(
        pa.table(dict(zip(["shop_id", "ean"], is_sold.nonzero())))
    )
    result = peers.find_nearest_peers(
        lines.withColumns({"ean": F.col("ean").cast("string"), "quantity": F.lit(1.0)})
    )
    sample_ids = np.arange(0, 10_000, 20)
    sizes = is_sold.sum(axis=1)
    intersections = is_sold[sample_ids].astype(float) @ is_sold.T
    top_scores = np.sort(
        intersections / (sizes[sample_ids, None] + sizes - intersections)
    )[:, -6:-1]
    assert (
        result.filter("shop_id % 20 = 0").agg(F.sum("jaccard")).first()[0]
        >= 0.9 * top_scores.sum()
    )
