"""Near-duplicate detection by SimHash, with covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are bucketed into hash tables, each keyed by the bits selected by one mask. The masks guarantee
that any two fingerprints within the Hamming radius collide in at least one table, so there are no false
negatives. Identical fingerprints are deduplicated. Oversized buckets are split recursively on their remaining
bits, so each task compares only small buckets and emits a spanning forest instead of all matching pairs.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.arrays import find_runs, rebatch_by_group
from tillbook.llm.components import (
    LINKS_SCHEMA,
    find_connected_components,
    merge_components,
    build_spanning_stars,
)
from tillbook.llm.frames import select_id_and_text, materialize, pack_row_struct
from tillbook.plans.joins import skew_join

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
MAX_BUCKET_SIZE = 2048

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
_TABLE_BATCH_BYTES = 8 << 20


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the smallest id in its component).

    Fingerprints are linked if their Hamming distance is at most `radius`. A text that is null or has no words
    gets fingerprint 0, which is linked like any other. Rows with null or duplicate ids are also linked by text;
    a component containing only null ids has a null id. `max_bucket` limits the work per task and does not
    affect the result. Empty input returns an empty DataFrame.
    """
    members = _assign_components(
        select_id_and_text(docs, id_column, text_column),
        shingle_words,
        radius,
        max_bucket,
    )
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, ["component"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` component: the one with the smallest id, nulls last."""
    rows = select_id_and_text(docs, id_column, text_column, pack_row_struct())
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    keys_to_keep = (
        _assign_components(rows, shingle_words, radius, MAX_BUCKET_SIZE)
        .groupBy("component")
        .agg(min_key.alias("key"))
    )
    return (
        rows.select(_row_key(), "row")
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace and A to Z are lowercased. A text with too few words for a shingle is treated as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks containing `fixed_bits`, such that any `radius` other bits are excluded by some mask.

    Each free bit gets a non-zero label of `radius + 1` bits. Each non-zero vector `v` defines a mask of the bits
    whose label has an odd dot product with `v`. For any `radius` labels, some `v` is orthogonal to all of them.
    """
    labels = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not fixed_bits >> bit & 1
    ]
    labelled_bits = [
        (bit, labels[index % len(labels)]) for index, bit in enumerate(free_bits)
    ]
    return sorted(
        {
            fixed_bits
            + sum(bit for bit, label in labelled_bits if (label & v).bit_count() % 2)
            for v in labels
        }
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (`node`, `root`) links connecting exactly the `fingerprint` values that match transitively within `radius`."""
    # Any bucket above this size has more than `radius` free bits, so each refined mask fixes at least one more.
    max_bucket = max(max_bucket, 1 << radius)
    pending = materialize(
        fingerprints.select(
            "fingerprint", F.lit(0).cast("long").alias("mask")
        ).distinct(),
        "simhashes",
    )
    masks, links = [0], []
    while masks:
        tables = _expand_to_covering_tables(pending, masks, radius)
        oversized_buckets = materialize(
            tables.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > max_bucket),
            "crowded",
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending = materialize(
                skew_join(tables, oversized_buckets, ["mask", "bucket"], "left_semi"),
                "simhashes",
            )
            tables = skew_join(
                tables, oversized_buckets, ["mask", "bucket"], "left_anti"
            )
        links.append(materialize(_link_buckets(tables, radius), "simhash-links"))
    return reduce(DataFrame.union, links)


def _row_key() -> Column:
    """Build a row key from the id and text hash. It is a struct, so it matches in joins even if the id is null."""
    # Match the type read back from a materialized table; otherwise a join would cast the key and shuffle again.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("key")
    )


def _assign_components(
    rows: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component`, identified by the component's smallest fingerprint."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    fingerprints = materialize(
        rows.select(_row_key(), simhash("text").alias("fingerprint")), "fingerprints"
    )
    components = find_connected_components(
        link_fingerprints(fingerprints, radius, max_bucket)
    ).withColumnRenamed("node", "fingerprint")
    members = skew_join(fingerprints, components, ["fingerprint"], "left")
    return materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "near-copies",
    )


def _expand_to_covering_tables(
    entries: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Explode each `fingerprint` into the hash tables covering the bits outside its `mask`, which must be in `masks`."""
    refinements_json = json.dumps(
        {mask: build_covering_masks(radius, mask) for mask in masks}
    )
    refined_masks = F.from_json(F.lit(refinements_json), "map<string, array<long>>")[
        F.col("mask").cast("string")
    ]
    tables = entries.select("fingerprint", F.explode(refined_masks).alias("mask"))
    # Deduplicate, since different masks can produce the same refined mask.
    tables = tables.distinct() if len(masks) > 1 else tables
    return tables.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_buckets(tables: DataFrame, radius: int) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in rebatch_by_group(
            batches, ["bucket", "mask"], _TABLE_BATCH_BYTES
        ):
            values = entries["fingerprint"].to_numpy()
            buckets = find_runs(
                entries["bucket"].to_numpy(), entries["mask"].to_numpy()
            )
            root = np.arange(len(values))
            for src, dst in _find_pairs_within_radius(
                values.view(np.uint64), *buckets, radius
            ):
                root = merge_components(root, src, dst)
            is_non_root = root != np.arange(len(values))
            nodes, star_roots = build_spanning_stars(
                values[is_non_root], values[root[is_non_root]]
            )
            yield pa.record_batch({"node": nodes, "root": star_roots})

    return (
        tables.repartition("bucket", "mask")
        .sortWithinPartitions("bucket", "mask")
        .mapInArrow(link_partition, LINKS_SCHEMA)
    )


def _find_pairs_within_radius(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs of entries in the same bucket within Hamming distance `radius`, as two-row index arrays.

    Each batch holds about as many pairs as there are entries, since merging a batch costs a pass over all entries.
    """
    remaining_in_bucket = (starts + sizes - 1).repeat(sizes) - np.arange(len(values))
    # Vectorized over all buckets: compare each entry with the one `step` positions later. Entries that have one sort first.
    order = np.argsort(-remaining_in_bucket, kind="stable")
    ordered_values = values[order]
    active_counts = np.bincount(remaining_in_bucket)[::-1].cumsum()[::-1].tolist()
    pairs, n_pairs = [], 0
    for step, n_active in enumerate(active_counts[1:], 1):
        indices = order[:n_active]
        matches = indices.compress(
            np.bitwise_count(ordered_values[:n_active] ^ values[step:].take(indices))
            <= radius
        )
        pairs.append([matches, matches + step])
        n_pairs += len(matches)
        if n_pairs >= len(values) or step == len(active_counts) - 1:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
