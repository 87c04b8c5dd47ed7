"""Set similarity between shops, for example by product, that scales to arbitrarily large sets."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans import gap_codes
from tillbook.plans.joins import skew_join
from tillbook.plans.windows import SlicedWindow
from tillbook.plans.workspace import write_scratch_table


@dataclass(frozen=True)
class ShopSets:
    """One set of 64-bit values per shop."""

    members: DataFrame
    """Distinct rows of `shop_id` and `member`."""
    summaries: DataFrame
    """Each set's `size`, order-independent `checksum` and MinHash signature (`minima`)."""
    arrays: DataFrame | None = None
    """Delta-encoded `members`: one row per chunk (`piece`) of a large set, or one with a null `piece` if small."""

    @classmethod
    def of(cls, df: DataFrame, hashes: int) -> "ShopSets":
        """Build the sets from rows of `shop_id` and `member`, with MinHash signatures of length `hashes`.

        Two signatures match at each position with probability equal to the sets' Jaccard similarity (Broder, 1997).
        """
        members = write_scratch_table(
            df.select("shop_id", "member").distinct(), "set-members"
        )
        summaries = members.groupBy("shop_id").agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("member")).alias("checksum"),
            F.array(
                *(F.min(F.xxhash64(F.lit(seed), "member")) for seed in range(hashes))
            ).alias("minima"),
        )
        return cls(members, write_scratch_table(summaries, "set-summaries"))

    def packed(self, max_array_bytes: int = 4096) -> "ShopSets":
        """Return a copy that also stores the sets as encoded arrays, worthwhile if each is compared many times.

        Members get IDs in descending order of frequency, so a set's deltas are small and take about a byte
        each. A set that might exceed `max_array_bytes` is split into chunks by ID range.
        """
        by_frequency = SlicedWindow(["everything"], [F.desc("count"), "member"])
        member_counts = by_frequency.slice(
            self.members.groupBy("member").count().withColumn("everything", F.lit(True))
        )
        member_ids = write_scratch_table(
            by_frequency.running_sums(member_counts, number=F.lit(1)).select(
                "member", "number"
            ),
            "set-numbers",
        )
        max_width = gap_codes.encoded_width(member_ids.count())
        large_sets = write_scratch_table(
            self.summaries.filter(F.col("size") * max_width > max_array_bytes).select(
                "shop_id", "size"
            ),
            "large-sets",
        )
        chunk_id = F.when(
            F.col("size").isNotNull(),
            F.floor(F.col("number") / max(max_array_bytes - max_width + 1, 1)),
        )
        arrays = (
            skew_join(
                skew_join(self.members, member_ids, ["member"]),
                large_sets,
                ["shop_id"],
                "left",
            )
            .groupBy("shop_id", chunk_id.alias("piece"))
            .agg(F.sort_array(F.collect_list("number")).alias("members"))
        )
        return replace(
            self,
            arrays=write_scratch_table(
                gap_codes.delta_encode(arrays, "members"), "set-arrays"
            ),
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Compute exact `intersection` and `union` sizes for distinct pairs of `shop_id` and `peer_id`.

        Pairs with disjoint sets are omitted.
        """
        sized_pairs = _join_both_sides(pairs, self.summaries, "size")
        if self.arrays is None:
            intersections = self._intersect_rows(
                write_scratch_table(sized_pairs, "set-pairs")
            )
        else:
            intersections = self._intersect_arrays(sized_pairs)
        union_size = F.col("size") + F.col("peer_size") - F.col("intersection")
        return intersections.select(
            *pairs.columns, "intersection", union_size.alias("union")
        )

    def _intersect_arrays(self, sized_pairs: DataFrame) -> DataFrame:
        """Count intersections by shuffling the smaller set to the larger. Hash joins avoid sorting the pairs."""
        smaller = self.arrays.toDF("smaller", "sought_piece", "sought").hint(
            "shuffle_hash"
        )
        larger = self.arrays.toDF("larger", "held_piece", "held").hint("shuffle_hash")
        joined = (
            _orient_pairs_by_size(sized_pairs)
            .join(smaller, "smaller")
            .drop("smaller")
            .join(larger, "larger")
            .filter(
                F.coalesce(F.col("sought_piece") == F.col("held_piece"), F.lit(True))
            )
            .select(*sized_pairs.columns, "sought", "held")
        )
        return (
            gap_codes.count_intersection(joined, "sought", "held", "intersection")
            .filter(F.col("intersection") > 0)
            .groupBy(*sized_pairs.columns)
            .agg(F.sum("intersection").alias("intersection"))
        )

    def _intersect_rows(self, sized_pairs: DataFrame) -> DataFrame:
        """Count the smaller set's members found in the larger, so a pair's cost scales with the smaller set."""
        oriented = _orient_pairs_by_size(sized_pairs)
        smaller = skew_join(
            self.members.toDF("smaller", "member"), oriented, ["smaller"]
        )
        larger = skew_join(
            self.members.toDF("larger", "member"),
            oriented.select("larger").distinct(),
            ["larger"],
        )
        matches = skew_join(smaller, larger, ["larger", "member"])
        return matches.groupBy(*sized_pairs.columns).agg(
            F.count("*").alias("intersection")
        )


def _orient_pairs_by_size(sized_pairs: DataFrame) -> DataFrame:
    """Add `smaller` and `larger` columns holding each pair's shop IDs, ordered by set size."""
    is_smaller = F.col("size") <= F.col("peer_size")
    return sized_pairs.withColumns(
        {
            "smaller": F.when(is_smaller, F.col("shop_id")).otherwise(F.col("peer_id")),
            "larger": F.when(is_smaller, F.col("peer_id")).otherwise(F.col("shop_id")),
        }
    )


def _join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add a column of `lookup` as `<column>` for the shop and as `peer_<column>` for its peer."""
    values = lookup.select("shop_id", column)
    return skew_join(
        skew_join(pairs, values, ["shop_id"]),
        values.toDF("peer_id", f"peer_{column}"),
        ["peer_id"],
    )
