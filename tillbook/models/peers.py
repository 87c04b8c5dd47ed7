"""Approximate nearest-neighbour search for shops with similar assortments, without comparing all pairs.

Shops are sorted by their MinHash signatures in several orderings, and adjacent shops become candidate pairs
(as in LSH Forest; Bawa et al., 2005). The result is then refined by scoring neighbours of neighbours until it
converges (NN-Descent; Dong et al., 2011). Each iteration is linear in the number of shops, even if a third of them
are similar, and only follows paths with an edge added by the previous iteration. The search may miss a true
nearest neighbour, but all reported similarities are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lines import with_product
from tillbook.plans.joins import skew_join
from tillbook.plans.sets import ShopSets
from tillbook.plans.windows import SlicedWindow, top_k
from tillbook.plans.workspace import write_scratch_table

_PAIR_KEY = ["shop_id", "peer_id"]
_HASHES_PER_SORT_KEY = 4


def find_nearest_peers(
    sales: DataFrame,
    num_peers: int = 5,
    num_orderings: int = 16,
    min_gain: float = 0.005,
) -> DataFrame:
    """Return up to `num_peers` peers per shop, with their `rank` and the `jaccard` similarity of the assortments.

    The search stops once an iteration's relative improvement in total similarity is at most `min_gain`.
    """

    def select_top_peers(scored_pairs: DataFrame) -> tuple[DataFrame, float]:
        top_peers = write_scratch_table(
            top_k(scored_pairs, ["shop_id"], [F.desc("jaccard"), "peer_id"], num_peers),
            "peers",
        )
        return top_peers, top_peers.agg(F.sum("jaccard")).first()[0] or 0.0

    assortments = ShopSets.of(
        with_product(sales.filter(F.col("quantity") > 0), "member"),
        hashes=num_orderings,
    ).packed()
    peers, total = select_top_peers(
        _score_pairs(
            _deduplicate_pairs(
                _pair_sorted_neighbours(assortments.summaries, num_orderings)
            ),
            assortments,
        )
    )
    edges = _build_peer_edges(peers, num_peers, earlier=peers.limit(0))
    candidates = _find_two_hop_pairs(edges).unionByName(
        _find_fallback_pairs(assortments.members, peers)
    )
    while True:
        previous_total = total
        new_pairs = _deduplicate_pairs(candidates).join(
            _deduplicate_pairs(peers), _PAIR_KEY, "left_anti"
        )
        peers, total = select_top_peers(
            peers.drop("rank").unionByName(_score_pairs(new_pairs, assortments))
        )
        if total <= previous_total * (1 + min_gain):
            return peers.select("shop_id", "peer_id", "rank", "jaccard")
        edges = _build_peer_edges(peers, num_peers, earlier=edges)
        candidates = _find_two_hop_pairs(edges)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct unordered pairs with the lower ID first, excluding self-pairs."""
    canonical_pairs = pairs.select(F.least(*_PAIR_KEY), F.greatest(*_PAIR_KEY)).toDF(
        *_PAIR_KEY
    )
    return canonical_pairs.filter(F.col("shop_id") != F.col("peer_id")).distinct()


def _score_pairs(pairs: DataFrame, assortments: ShopSets) -> DataFrame:
    """Compute `jaccard` once per unordered pair and return it in both directions."""
    overlaps = assortments.overlaps(pairs)
    swapped = F.struct(
        F.col("peer_id").alias("shop_id"), F.col("shop_id").alias("peer_id")
    )
    jaccard = F.col("intersection") / F.col("union")
    return overlaps.select(
        F.inline(F.array(F.struct(*_PAIR_KEY), swapped)), jaccard.alias("jaccard")
    )


def _pair_sorted_neighbours(summaries: DataFrame, num_orderings: int) -> DataFrame:
    sort_key = F.slice(
        F.concat("minima", "minima"), F.col("order"), _HASHES_PER_SORT_KEY
    )
    entries = summaries.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(num_orderings)))
    )
    # Break ties differently in each ordering, so a shop is paired with several shops that have the same assortment.
    window = SlicedWindow(["order"], ["key", F.xxhash64("order", "shop_id"), "shop_id"])
    sliced = window.slice(entries.select("shop_id", "order", sort_key.alias("key")))
    return (
        window.with_next(sliced, "peer_id", F.col("shop_id"))
        .select(*_PAIR_KEY)
        .dropna()
    )


def _build_peer_edges(
    peers: DataFrame, num_peers: int, earlier: DataFrame
) -> DataFrame:
    """Build edges from each shop to its peers and to its `num_peers` closest reverse neighbours.

    `is_new` flags edges that are not in `earlier`.
    """
    reversed_pairs = peers.select("peer_id", "shop_id", "jaccard").toDF(
        *_PAIR_KEY, "jaccard"
    )
    reverse_neighbours = top_k(
        reversed_pairs,
        ["shop_id"],
        [F.desc("jaccard"), F.xxhash64(*_PAIR_KEY)],
        num_peers,
    )
    edges = (
        peers.select(*_PAIR_KEY).union(reverse_neighbours.select(*_PAIR_KEY)).distinct()
    )
    flagged_edges = edges.join(
        earlier.select(*_PAIR_KEY, F.lit(False).alias("is_new")), _PAIR_KEY, "left"
    )
    return write_scratch_table(flagged_edges.fillna({"is_new": True}), "peer-steps")


def _find_two_hop_pairs(edges: DataFrame) -> DataFrame:
    """Find two-hop pairs with at least one new edge. Peer lists only improve, so rejected pairs need no rescoring."""
    paths = skew_join(
        edges.toDF("shop_id", "via", "is_new"),
        edges.toDF("via", "peer_id", "next_is_new"),
        ["via"],
    )
    return paths.filter(F.col("is_new") | F.col("next_is_new")).select(*_PAIR_KEY)


def _find_fallback_pairs(members: DataFrame, peers: DataFrame) -> DataFrame:
    """Pair unmatched shops with other sellers of their products, so every shop that shares a product gets a peer."""
    sellers = members.groupBy("member").agg(
        F.array(F.min("shop_id"), F.max("shop_id")).alias("sellers")
    )
    unmatched = skew_join(
        members, peers.select("shop_id").distinct(), ["shop_id"], "left_anti"
    )
    return skew_join(unmatched, sellers, ["member"]).select(
        "shop_id", F.explode("sellers").alias("peer_id")
    )
