"""Route identical byte windows in a corpus to small shards, filtering out text that cannot be a duplicate.

A window's *anchor* (its minimizer) is the minimum hash of its fixed-length substrings, so identical windows have
the same anchor and adjacent windows usually share one. Only anchors are shuffled initially. If an anchor occurs
in a single document, its windows are pruned. Every other anchor is assigned a shard keyed by the location of its
first occurrence, so all anchors of a copied passage map to the same shard and it is shuffled as one region.

An anchor that occurs in many documents is *hot*. Its windows are salted across several shards and flagged
`crowded`, because no single shard sees all of them.

The input rows are *pieces*: the `data` at offset `start` in the text identified by `doc_id` and `variant`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_ranges,
    find_runs,
    stable_argsort,
)
from tillbook.llm.frames import materialize

PIECE_KEY = ["doc_id", "variant", "start"]
MAX_WINDOWS_PER_PIECE = 1 << 15

_ANCHORS_PER_BATCH = 300_000
_ANCHORS_PER_BUCKET = 1_000_000
_WINDOWS_PER_HASH_STEP = 1 << 15
_HOME_BLOCK_BYTES = 1024
_MAX_DOCUMENTS_PER_BATCH = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A span is `windows` consecutive windows starting at offset `at` in a piece, tagged with its anchor or shard.
_PIECE_FIELDS = [("start", "<u4"), ("variant", "<u4"), ("doc_id", "<i8")]
_STRETCH = [("at", "<u2"), ("windows", "<u2"), ("crowded", "?"), *_PIECE_FIELDS]
_ANCHORED_DTYPE = np.dtype([("anchor", "<u4"), *_STRETCH])
_ROUTED_DTYPE = np.dtype([*_STRETCH, ("shard", "<i8")])
_PACKED_SCHEMA = "bucket int, stretches binary"
_ROUTES_SCHEMA = "doc_id long, variant long, start long, at int, windows int, shard long, crowded boolean"


def route_windows(
    pieces: DataFrame, window: int, anchor_length: int, max_documents: int, seed: int
) -> DataFrame:
    """Return the regions of `pieces` whose windows may occur in another document, adding `shard` and `crowded`.

    Each candidate window starts in exactly one region. Identical windows are either all in one shard or all
    flagged `crowded`. For each anchor, a shard receives windows from at most roughly `max_documents` documents.
    """
    bytes_per_anchor = (window - anchor_length + 2) / 2
    total_bytes = pieces.agg(F.sum(F.length("data"))).first()[0] or 0
    num_buckets = int(total_bytes / bytes_per_anchor / _ANCHORS_PER_BUCKET) + 1

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_pieces, batches):
            for start, end in batch_ranges(
                flatten_bytes(batch["data"])[1],
                int(_ANCHORS_PER_BATCH * bytes_per_anchor),
            ):
                spans_and_anchors = _find_anchored_spans(
                    batch[start:end], window, anchor_length, seed
                )
                spans, anchors = _salt_hot_anchors(*spans_and_anchors)
                # The high 32 bits select the bucket and the low 32 are shuffled. Collisions only cause extra work.
                spans["anchor"] = anchors.astype(np.uint32)
                yield _pack_spans(spans, anchors, num_buckets)

    def route_bucket(packed: pa.Table) -> pa.Table:
        routed = _assign_shards(
            _unpack_spans(packed, _ANCHORED_DTYPE), max_documents, seed
        )
        return pa.table(
            _pack_spans(
                routed,
                _hash_integers(*(routed[name] for name in PIECE_KEY)),
                num_buckets,
            )
        )

    def merge_spans(packed: pa.Table) -> pa.Table:
        return _regions(_unpack_spans(packed, _ROUTED_DTYPE))

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(num_buckets, "bucket").groupBy("bucket")

    # Sort within partitions so that a retried task builds the same batches and detects the same hot anchors.
    anchor_buckets = group_by_bucket(
        pieces.sortWithinPartitions(*PIECE_KEY).mapInArrow(
            extract_anchors, _PACKED_SCHEMA
        )
    )
    routes = materialize(
        group_by_bucket(
            anchor_buckets.applyInArrow(route_bucket, _PACKED_SCHEMA)
        ).applyInArrow(merge_spans, _ROUTES_SCHEMA),
        "routes",
    )
    data = F.substring("data", F.col("at") + 1, F.col("windows") + window - 1)
    regions = pieces.dropDuplicates(PIECE_KEY).join(routes, PIECE_KEY)
    return regions.withColumns(
        {"start": F.col("start") + F.col("at"), "data": data}
    ).drop("at", "windows")


def compute_window_anchors(
    data: np.ndarray, window: int, anchor_length: int, seed: int
) -> np.ndarray:
    """Return the minimum hash of the `anchor_length`-byte substrings in each window of `data`."""
    word_size = min(8, 1 << anchor_length.bit_length() - 1)
    word_hashes = _hash_integers(
        np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
        + np.uint64(seed)
    )
    num_substrings = len(data) - anchor_length + 1
    min_hashes = word_hashes[anchor_length - word_size :].copy()
    for offset in range(0, anchor_length - word_size, word_size):
        min_hashes *= _HASH_MULTIPLIER
        min_hashes += word_hashes[offset : offset + num_substrings]
    num_covered = 1
    substrings_per_window = window - anchor_length + 1
    while num_covered < substrings_per_window:
        step = min(num_covered, substrings_per_window - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes


def _hash_integers(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes."""
    hashes = np.uint64(0)
    for values in arrays:
        hashes = (hashes + values.astype(np.uint64, copy=False)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    unique_indices, _ = find_runs(*(pieces[name].to_numpy() for name in PIECE_KEY))
    return pieces if len(unique_indices) == len(pieces) else pieces.take(unique_indices)


def _find_anchored_spans(
    pieces: pa.RecordBatch, window: int, anchor_length: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the spans of consecutive windows that share an anchor, and each span's anchor."""
    data, offsets = flatten_bytes(pieces["data"])
    ends = offsets[1:] - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[ends] = True
    chunk_results = []
    for start in range(0, ends[-1], _WINDOWS_PER_HASH_STEP):
        anchors = compute_window_anchors(
            data[start : start + _WINDOWS_PER_HASH_STEP + window - 1],
            window,
            anchor_length,
            seed,
        )
        (run_starts,) = (
            np.append(True, anchors[1:] != anchors[:-1])
            | is_boundary[start : start + len(anchors)]
        ).nonzero()
        chunk_results.append((start + run_starts, anchors[run_starts]))
    span_starts, anchors = map(np.concatenate, zip(*chunk_results))
    window_counts = np.diff(span_starts, append=ends[-1])
    piece_indices = np.arange(len(pieces)).repeat(
        np.diff(span_starts.searchsorted(offsets))
    )
    in_bounds = span_starts < ends[piece_indices]
    piece_indices = piece_indices[in_bounds]
    spans = np.zeros(len(piece_indices), _ANCHORED_DTYPE)
    spans["at"], spans["windows"] = (
        span_starts[in_bounds] - offsets[piece_indices],
        window_counts[in_bounds],
    )
    for name in PIECE_KEY:
        spans[name] = pieces[name].to_numpy()[piece_indices]
    return spans, _hash_integers(anchors[in_bounds])


def _salt_hot_anchors(
    spans: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt anchors that are already hot within this batch to avoid bucket skew.

    An empty marker span is emitted under each original anchor so its other occurrences are also flagged `crowded`.
    """
    truncated_anchors = anchors.astype(np.uint32)
    order = stable_argsort(truncated_anchors)
    hot_indices = order[
        _count_documents_per_anchor(truncated_anchors[order], spans["doc_id"][order])
        > _MAX_DOCUMENTS_PER_BATCH
    ]
    hot_anchors = np.unique(anchors[hot_indices])
    markers = np.zeros(len(hot_anchors), _ANCHORED_DTYPE)
    markers["doc_id"] = np.iinfo(np.int64).max
    markers["crowded"] = spans["crowded"][hot_indices] = True
    anchors[hot_indices] = _hash_integers(
        anchors[hot_indices], spans["doc_id"][:1], spans["start"][:1]
    )
    spans_with_markers = np.concatenate(
        [spans.view(np.uint8), markers.view(np.uint8)]
    ).view(_ANCHORED_DTYPE)
    return spans_with_markers, np.concatenate([anchors, hot_anchors])


def _count_documents_per_anchor(anchors: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the distinct document count for each entry's anchor. Entries must be sorted by anchor and document."""
    starts, sizes = find_runs(anchors)
    document_starts, _ = find_runs(anchors, doc_ids)
    return np.diff(
        document_starts.searchsorted(starts), append=len(document_starts)
    ).repeat(sizes)


def _pack_spans(
    spans: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket spans by the high 32 bits of their hashes and serialize each bucket as one binary value."""
    bucket_ids = (
        (hashes >> np.uint64(32)).astype(np.int64) * num_buckets >> 32
    ).astype(np.int32)
    order = stable_argsort(bucket_ids)
    starts, sizes = find_runs(bucket_ids[order])
    packed = to_binary_array(spans.take(order), lengths_to_offsets(sizes))
    return pa.record_batch({"bucket": bucket_ids[order[starts]], "stretches": packed})


def _unpack_spans(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(packed["stretches"])[0].view(dtype)


def _assign_shards(spans: np.ndarray, max_documents: int, seed: int) -> np.ndarray:
    """Return the candidate duplicate spans with shards assigned. The input must include all spans of its anchors."""
    order = stable_argsort(spans["anchor"])
    _, sizes = find_runs(spans["anchor"][order])
    spans = spans.take(order[(sizes > 1).repeat(sizes) | spans["crowded"][order]])
    block_ids = (spans["start"] + spans["at"]) // _HOME_BLOCK_BYTES
    order = np.lexsort((block_ids, spans["doc_id"], spans["anchor"]))
    spans = spans.take(order)
    block_ids = block_ids[order]

    starts, sizes = find_runs(spans["anchor"])
    doc_counts = _count_documents_per_anchor(spans["anchor"], spans["doc_id"])
    # Round up to a power of two so that the anchors of one passage use the same number of salts.
    num_salts = 1 << np.ceil(np.log2(np.maximum(doc_counts / max_documents, 1))).astype(
        np.uint64
    )
    salt = _hash_integers(np.array([seed]), spans["doc_id"]) % num_salts
    routed = np.empty(len(spans), _ROUTED_DTYPE)
    for name, _ in _STRETCH:
        routed[name] = spans[name]
    routed["crowded"] = np.logical_or.reduceat(spans["crowded"], starts).repeat(
        sizes
    ) | (num_salts > 1)
    routed["shard"] = _hash_integers(
        _hash_integers(spans["doc_id"][starts], block_ids[starts]).repeat(sizes), salt
    ).view(np.int64)
    (candidate_indices,) = (
        ((doc_counts > 1) | routed["crowded"]) & (routed["windows"] > 0)
    ).nonzero()
    # Sort spans by document to improve shuffle compression.
    return routed.take(candidate_indices[routed["doc_id"][candidate_indices].argsort()])


def _regions(routed: np.ndarray) -> pa.Table:
    """Merge spans into maximal runs of windows with the same shard. The input must include all spans of its pieces."""
    routed = routed.take(np.lexsort([routed[name] for name in ["at", *PIECE_KEY]]))
    _, sizes = find_runs(*(routed[name] for name in PIECE_KEY))
    # Map the pieces into one global offset space, with gaps between them.
    base_offsets = np.arange(len(sizes)).repeat(sizes) * 2 * MAX_WINDOWS_PER_PIECE
    starts = base_offsets + routed["at"]
    ends = starts + routed["windows"]
    # Duplicate rows in different tasks emit the same windows. Keep only the first occurrence of each.
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    (nonempty,) = (starts < ends).nonzero()
    routed, base_offsets, starts, window_counts = (
        routed.take(nonempty),
        base_offsets[nonempty],
        starts[nonempty],
        (ends - starts)[nonempty],
    )

    cumulative_gaps = starts - lengths_to_offsets(window_counts)[:-1]
    run_starts, _ = find_runs(cumulative_gaps, routed["shard"], routed["crowded"])
    return pa.table(
        {
            **{name: routed[name][run_starts].astype(np.int64) for name in PIECE_KEY},
            "at": (starts - base_offsets)[run_starts].astype(np.int32),
            "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
            "shard": routed["shard"][run_starts],
            "crowded": routed["crowded"][run_starts],
        }
    )
