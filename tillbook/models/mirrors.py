"""Detect shops with near-duplicate sales feeds, using an exact similarity join that avoids comparing all pairs.

1. Shops very close to the same centre feed form a *clique*. Jaccard distance satisfies the triangle inequality,
   so all members are linked to each other and the number of comparisons is linear in the number of copies.
2. Linked shops must share two of their rarer lines within the same hash bucket. Only cliques that share
   such a pair of lines are compared, which extends prefix filtering (Chaudhuri et al., 2006).
3. Candidate cliques are compared by their centres. Members are grouped into *rings* by distance from the
   centre, and the triangle inequality accepts or prunes whole ring pairs. Individual shops are compared only if
   the distance bounds of their rings straddle the threshold.
4. Groups are the connected components of the linked cliques.

MinHash is used only for candidate generation. Links follow from exact overlaps, with no false positives or negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.components import connected_components
from tillbook.plans.joins import skew_join
from tillbook.plans.sets import ShopSets
from tillbook.plans.workspace import materialize, write_scratch_table

FEED_COLUMNS = ["sale_date", "ean", "quantity", "unit_gross"]

# MinHash LSH bands for finding candidate clique centres. Recall is 99.9% for feeds that are 90% similar.
_BANDS = 4
_HASHES_PER_BAND = 2
# Target number of lines per hash bucket. The actual average can be up to twice this.
_LINES_PER_PART = 4
# Lines of similar frequency are split by hash into this many ranks, for a finer prefix cutoff.
_BUCKETS_PER_DOUBLING = 16


def find_mirrored_groups(sales: DataFrame, min_overlap_pct: int = 70) -> DataFrame:
    """Return each linked shop with its `group_id`, `group_size` and number of direct `links`.

    A feed is a shop's set of distinct `FEED_COLUMNS` tuples without nulls, each stored as a 64-bit hash. Two shops
    are linked if the Jaccard similarity of their feeds is at least `min_overlap_pct` percent.
    """
    if not 50 < min_overlap_pct <= 100:
        raise ValueError("min_overlap_pct must be above 50 and at most 100")
    lines = sales.dropna(subset=FEED_COLUMNS).withColumn(
        "member", F.xxhash64(*FEED_COLUMNS)
    )
    feeds = ShopSets.of(lines, hashes=_BANDS * _HASHES_PER_BAND)
    shops = write_scratch_table(_with_cliques(feeds, min_overlap_pct), "cliques")
    ring_pairs = write_scratch_table(
        _find_candidate_ring_pairs(feeds, shops, min_overlap_pct), "ring-pairs"
    )
    candidate_pairs = _expand_to_shop_pairs(
        ring_pairs.filter(~F.col("all_linked")), shops, min_overlap_pct
    )
    shop_links = feeds.overlaps(candidate_pairs).filter(
        _meets_overlap_threshold(min_overlap_pct)
    )
    return _assign_groups(
        shops, ring_pairs.filter("all_linked"), write_scratch_table(shop_links, "links")
    )


def _meets_overlap_threshold(overlap_pct: Column | float) -> Column:
    return F.col("intersection") * 100 >= F.col("union") * overlap_pct


def _prefix_peer_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"peer_{name.removeprefix('shop_')}" for name in df.columns))


def _with_cliques(feeds: ShopSets, min_overlap_pct: int) -> DataFrame:
    """Assign each shop a `clique`: the lowest shop ID found within half the distance threshold, or its own.

    Also returns the feed `size` and `ring`, the Jaccard distance from the centre's feed in percent, rounded up.
    """
    bands = [
        F.xxhash64(F.slice("minima", 1 + band * _HASHES_PER_BAND, _HASHES_PER_BAND))
        for band in range(_BANDS)
    ]
    buckets = feeds.summaries.select(
        "shop_id", F.explode(F.array("checksum", *bands)).alias("bucket")
    )
    candidate_pairs = (
        skew_join(
            buckets,
            buckets.groupBy("bucket").agg(F.min("shop_id").alias("peer_id")),
            ["bucket"],
        )
        .filter(F.col("peer_id") < F.col("shop_id"))
        .select("shop_id", "peer_id")
        .distinct()
    )
    centres = (
        feeds.overlaps(candidate_pairs)
        .filter(_meets_overlap_threshold((100 + min_overlap_pct) / 2))
        .withColumn(
            "ring",
            F.ceil((F.col("union") - F.col("intersection")) * 100 / F.col("union")),
        )
        .groupBy("shop_id")
        .agg(
            F.min("peer_id").alias("centre"), F.min_by("ring", "peer_id").alias("ring")
        )
    )
    assignments = feeds.summaries.join(centres, "shop_id", "left").fillna({"ring": 0})
    return assignments.select(
        "shop_id", "size", F.coalesce("centre", "shop_id").alias("clique"), "ring"
    )


def _num_hash_buckets(feed_size: Column) -> Column:
    """Return a feed's bucket count: a power of two, so a larger feed's buckets nest within a smaller one's."""
    return F.pow(
        2, F.floor(F.log2(F.greatest(feed_size / _LINES_PER_PART, F.lit(1))))
    ).cast("long")


def _prefix_filter_lines(
    feeds: DataFrame, shops: DataFrame, min_overlap_pct: int
) -> DataFrame:
    """Drop each feed's most frequent lines and any lines that occur in only one clique.

    All shops use the same global ordering by `commonness`. Each prefix is long enough that two linked
    feeds still share more lines than the larger feed has hash buckets.
    """
    lines = skew_join(feeds, shops, ["shop_id"])
    frequency_rank = F.floor(F.log2("senders")) * _BUCKETS_PER_DOUBLING + F.pmod(
        F.hash("member"), _BUCKETS_PER_DOUBLING
    )
    cross_clique_ranks = (
        lines.groupBy("member")
        .agg(
            F.count("*").alias("senders"),
            (F.min("clique") < F.max("clique")).alias("crosses_cliques"),
        )
        .filter("crosses_cliques")
        .select("member", frequency_rank.alias("commonness"))
    )
    shared_lines = materialize(skew_join(lines, cross_clique_ranks, ["member"]))
    min_overlap = F.ceil(F.col("size") * min_overlap_pct / 100)
    max_peer_size = F.col("size") * 100 / min_overlap_pct
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shop_id").orderBy(F.desc("commonness"))
    )
    cutoffs = (
        shared_lines.groupBy("shop_id", "size", "commonness")
        .count()
        .withColumn(
            "needed", cumulative_count >= min_overlap - _num_hash_buckets(max_peer_size)
        )
        .filter("needed")
        .groupBy("shop_id")
        .agg(F.max("commonness").alias("limit"))
    )
    return skew_join(shared_lines, cutoffs, ["shop_id"]).filter(
        F.col("commonness") <= F.col("limit")
    )


def _find_candidate_clique_pairs(
    feeds: DataFrame, shops: DataFrame, min_overlap_pct: int
) -> DataFrame:
    """Return candidate (`clique`, `peer_clique`) pairs, a superset of all linked clique pairs."""
    # The bucket count scales with feed size, so the collected lists stay short even for large feeds.
    buckets = (
        _prefix_filter_lines(feeds, shops, min_overlap_pct)
        .groupBy(
            "shop_id", "clique", F.pmod("member", _num_hash_buckets(F.col("size")))
        )
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    signatures = (
        buckets.select(
            "clique", "members", F.posexplode("members").alias("at", "first")
        )
        .withColumn(
            "second", F.explode(F.slice("members", F.col("at") + 2, F.size("members")))
        )
        .select("clique", F.xxhash64("first", "second").alias("signature"))
        .distinct()
    )
    return (
        skew_join(
            signatures,
            signatures.withColumnRenamed("clique", "peer_clique"),
            ["signature"],
        )
        .filter(F.col("clique") < F.col("peer_clique"))
        .select("clique", "peer_clique")
        .distinct()
    )


def _find_candidate_ring_pairs(
    feeds: ShopSets, shops: DataFrame, min_overlap_pct: int
) -> DataFrame:
    """Return cross-clique ring pairs that may contain a link. `all_linked` means every shop pair must be linked."""
    clique_pairs = _find_candidate_clique_pairs(feeds.members, shops, min_overlap_pct)
    centre_overlaps = feeds.overlaps(
        clique_pairs.withColumns(
            {"shop_id": F.col("clique"), "peer_id": F.col("peer_clique")}
        )
    )
    rings = shops.groupBy("clique", "ring").agg(F.count("*").alias("members"))
    slack = F.col("ring") + F.col("peer_ring")
    return (
        skew_join(
            skew_join(centre_overlaps, rings, ["clique"]),
            _prefix_peer_columns(rings),
            ["peer_clique"],
        )
        .filter(_meets_overlap_threshold(min_overlap_pct - slack))
        .select(
            *rings.columns,
            *_prefix_peer_columns(rings).columns,
            _meets_overlap_threshold(min_overlap_pct + slack).alias("all_linked"),
        )
    )


def _expand_to_shop_pairs(
    ring_pairs: DataFrame, shops: DataFrame, min_overlap_pct: int
) -> DataFrame:
    """Expand ring pairs into shop pairs, pruning those whose feed sizes differ too much to meet the threshold."""
    return (
        skew_join(
            skew_join(ring_pairs, shops, ["clique", "ring"]),
            _prefix_peer_columns(shops),
            ["peer_clique", "peer_ring"],
        )
        .filter(
            F.least("size", "peer_size") * 100
            >= F.greatest("size", "peer_size") * min_overlap_pct
        )
        .select("shop_id", "peer_id", "clique", "peer_clique")
    )


def _assign_groups(
    shops: DataFrame, ring_links: DataFrame, shop_links: DataFrame
) -> DataFrame:
    clique_links = shop_links.select("clique", "peer_clique").union(
        ring_links.select("clique", "peer_clique")
    )
    components = connected_components(
        clique_links, "clique", "peer_clique"
    ).withColumnRenamed("node", "clique")
    cliques = (
        shops.groupBy("clique")
        .agg(F.count("*").alias("clique_size"), F.min("shop_id").alias("lowest"))
        .join(components, "clique", "left")
        .withColumn("component", F.coalesce("component", "clique"))
    )
    groups = (
        cliques.groupBy("component")
        .agg(
            F.min("lowest").alias("group_id"), F.sum("clique_size").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
    )
    shop_link_counts = (
        shop_links.select(F.explode(F.array("shop_id", "peer_id")).alias("shop_id"))
        .groupBy("shop_id")
        .count()
    )
    ring_link_counts = (
        ring_links.select("clique", "ring", "peer_members")
        .union(ring_links.select("peer_clique", "peer_ring", "members"))
        .groupBy("clique", "ring")
        .agg(F.sum("peer_members").alias("in_rings"))
    )
    link_count = (
        F.col("clique_size") - 1 + F.zeroifnull("in_rings") + F.zeroifnull("count")
    )
    grouped_shops = skew_join(
        shops, skew_join(cliques, groups, ["component"]), ["clique"]
    )
    return (
        skew_join(grouped_shops, ring_link_counts, ["clique", "ring"], "left")
        .join(shop_link_counts, "shop_id", "left")
        .select("shop_id", "group_id", "group_size", link_count.alias("links"))
    )
