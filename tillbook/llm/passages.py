"""Suffix-array deduplication: remove passages that already occur in an earlier document.

A byte is removed if it falls in a *window*, a substring of `min_length` bytes, that also occurs in a document
with a smaller id. `passage_routing` groups candidate duplicate text into small shards, and a suffix array over
each shard finds the windows that match exactly.

The windows of a very common passage are salted across many shards. Each shard marks the duplicates in all but its
earliest document, and only the unresolved windows go on to the next pass, so no task has to hold every copy.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    batch_ranges,
    python_values,
    concat_ranges,
    find_runs,
    rebatch_by_group,
)
from tillbook.llm.frames import select_id_and_text, materialize, pack_row_struct
from tillbook.llm.passage_routing import MAX_WINDOWS_PER_PIECE, PIECE_KEY, route_windows
from tillbook.llm.suffix_array import build_suffix_arrays
from tillbook.plans.joins import skew_join

MIN_LENGTH = 50
MAX_DOCUMENTS = 256

# Longer anchors produce fewer chance matches; shorter ones are shared by more adjacent windows.
_ANCHOR_LENGTH_RATIO = 0.56
_SHARD_BUFFER_BYTES = 24 << 20
_SORT_BATCH_BYTES = 1 << 19
_SHARD_RESULTS_SCHEMA = "doc_id long, variant long, start long, end long, data binary"


def find_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` runs (`start`, `end`) and the `kept` bytes for each row.

    Text is compared as UTF-8 bytes, with null treated as empty. Windows are matched against the original input
    and never cross documents. Duplicates within a document, or between rows with the same id, are not removed.
    Rows with a null id are excluded from matching and left unchanged. `max_documents` limits shard size without
    affecting the result. Empty input produces no rows.
    """
    annotated = _with_removed_runs(
        select_id_and_text(docs, id_column, text_column), min_length, max_documents
    )
    deduplicated_bytes = _strip_removed_runs(F.col("text"), b"".join)
    return annotated.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        deduplicated_bytes.alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Remove the runs found by `find_repeated_passages` from the text column, preserving all rows and columns.

    Partially removed characters are dropped entirely so the text stays valid UTF-8. The resulting text may be
    empty. Null text and text without repeated passages are left unchanged.
    """
    annotated = _with_removed_runs(
        select_id_and_text(docs, id_column, text_column, pack_row_struct()),
        min_length,
        MAX_DOCUMENTS,
    )
    text = _strip_removed_runs(F.col("row")[text_column], _join_whole_characters).cast(
        "string"
    )
    return annotated.select(
        F.col("row").withField(text_column, text).alias("row")
    ).select("row.*")


def _with_removed_runs(docs: DataFrame, window: int, max_documents: int) -> DataFrame:
    if window < 1 or max_documents < 2:
        raise ValueError(
            "A window needs at least one byte, and a shard at least two documents"
        )
    # The checksum distinguishes different texts that share an id.
    docs = docs.withColumn("variant", F.crc32("text"))
    spans = reduce(
        DataFrame.union,
        _find_repeated_spans(_split_into_pieces(docs, window), window, max_documents),
    )
    span_bounds = spans.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # Merge intervals: with starts and ends sorted separately, gaps occur exactly where a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    removed_runs = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    merged = span_bounds.select("doc_id", "variant", removed_runs.alias("removed"))
    annotated = skew_join(docs, merged, ["doc_id", "variant"], "left")
    return annotated.withColumn("removed", F.coalesce("removed", F.array()))


def _split_into_pieces(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size so that each window starts in exactly one piece."""
    texts = docs.select("doc_id", "variant", F.col("text").cast("binary").alias("data"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("data") >= window))
    starts = F.sequence(
        F.lit(0), F.length("data") - window, F.lit(MAX_WINDOWS_PER_PIECE)
    )
    data = F.substring("data", F.col("start") + 1, MAX_WINDOWS_PER_PIECE + window - 1)
    pieces = texts.withColumn("start", F.explode(starts))
    return pieces.select(
        "doc_id", "variant", F.col("start").cast("long"), data.alias("data")
    )


def _find_repeated_spans(
    pieces: DataFrame, window: int, max_documents: int
) -> Iterator[DataFrame]:
    """Yield the spans (`doc_id`, `variant`, `start`, `end`) covered by duplicate windows, one DataFrame per pass."""

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for regions in rebatch_by_group(batches, ["shard"], _SHARD_BUFFER_BYTES):
            for shards in _batch_shards_by_size(regions):
                yield from _find_repeats_in_shards(shards, window)

    anchor_length = max(1, round(_ANCHOR_LENGTH_RATIO * window))
    for seed in count():
        regions = route_windows(pieces, window, anchor_length, max_documents, seed)
        shards = regions.repartition("shard").sortWithinPartitions("shard")
        shard_results = materialize(
            shards.mapInArrow(find_partition_repeats, _SHARD_RESULTS_SCHEMA), "spans"
        )
        yield shard_results.filter(F.col("data").isNull()).drop("data")
        pieces = shard_results.filter(F.col("data").isNotNull()).select(
            *PIECE_KEY, "data"
        )
        if pieces.isEmpty():
            return
        # Later passes hash the full window, so a hot anchor's windows are identical and their count drops every pass.
        anchor_length = window


def _batch_shards_by_size(regions: pa.Table) -> Iterator[pa.Table]:
    """Batch shards of similar size, since the largest shard sets the number of sort steps for its whole batch."""
    regions = regions.combine_chunks()
    starts, counts = find_runs(regions["shard"].to_numpy())
    _, offsets = flatten_bytes(regions["data"])
    sizes = offsets[starts + counts] - offsets[starts]
    order = sizes.argsort()
    for start, end in batch_ranges(lengths_to_offsets(sizes[order]), _SORT_BATCH_BYTES):
        yield regions.take(
            concat_ranges(starts[order[start:end]], counts[order[start:end]])
        )


def _find_repeats_in_shards(regions: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and unresolved spans in a set of complete shards.

    If highly repetitive text makes a shard too large to sort at once, it is processed in batches in document
    order. One occurrence of each window seen so far is carried forward for comparison with later batches.
    """
    regions = regions.sort_by([("shard", "ascending"), ("doc_id", "ascending")])
    seen_regions = regions.slice(0, 0)
    for start, end in batch_ranges(
        flatten_bytes(regions["data"])[1], _SORT_BATCH_BYTES
    ):
        batch = pa.concat_tables(
            [seen_regions, regions[start:end]], promote_options="default"
        )
        sorted_windows = _SortedWindows(batch, window)
        yield from sorted_windows.verdicts(from_region=len(seen_regions)).to_batches()
        if end < len(regions):
            seen_regions = sorted_windows.first_occurrences()


class _SortedWindows:
    """The windows of a set of regions in per-shard suffix array order, so identical windows are adjacent."""

    def __init__(self, regions: pa.Table, window: int):
        self._regions = regions.drop_columns("data")
        self._window = window
        self._data, self._offsets = data, offsets = flatten_bytes(regions["data"])
        self._region_at = np.arange(len(regions)).repeat(np.diff(offsets))
        shard_starts, _ = find_runs(regions["shard"].to_numpy())
        order = build_suffix_arrays(data, np.append(offsets[shard_starts], len(data)))
        self._order = order[order + window <= offsets[1:][self._region_at[order]]]
        windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
        self._equal_starts, self._equal_sizes = find_runs(windows[self._order])

    def verdicts(self, from_region: int) -> pa.Table:
        """Return spans that duplicate an earlier document (null `data`) and unresolved spans (with their `data`)."""
        region_indices = self._region_at[self._order]
        doc_ids, is_hot = (
            self._regions[name].to_numpy()[region_indices]
            for name in ("doc_id", "crowded")
        )
        is_duplicate = (
            np.minimum.reduceat(doc_ids, self._equal_starts).repeat(self._equal_sizes)
            < doc_ids
        )
        in_scope = region_indices >= from_region
        duplicate_spans = self._spans(
            self._order[in_scope & is_duplicate], with_data=False
        )
        unresolved_spans = self._spans(
            self._order[in_scope & is_hot & ~is_duplicate], with_data=True
        )
        return pa.concat_tables([duplicate_spans, unresolved_spans]).select(
            [*PIECE_KEY, "end", "data"]
        )

    def first_occurrences(self) -> pa.Table:
        """Return regions containing only the first occurrence of each distinct window."""
        spans = self._spans(
            np.minimum.reduceat(self._order, self._equal_starts), with_data=True
        )
        return spans.select([*PIECE_KEY, "data", "shard", "crowded"])

    def _spans(self, window_starts: np.ndarray, with_data: bool) -> pa.Table:
        """Merge the given windows into spans of consecutive windows within each region."""
        is_selected = np.zeros(len(self._data), bool)
        is_selected[window_starts] = True
        run_starts, window_counts = find_runs(is_selected, self._region_at)
        run_starts, lengths = (
            run_starts[is_selected[run_starts]],
            window_counts[is_selected[run_starts]] + self._window - 1,
        )
        source_regions = self._regions.take(self._region_at[run_starts])
        start = (
            source_regions["start"].to_numpy()
            + run_starts
            - self._offsets[self._region_at[run_starts]]
        )
        data = (
            to_binary_array(
                self._data[concat_ranges(run_starts, lengths)],
                lengths_to_offsets(lengths),
            )
            if with_data
            else [None] * len(run_starts)
        )
        columns = {
            "start": start,
            "end": start + lengths,
            "data": pa.array(data, pa.binary()),
        }
        return pa.table(
            dict(zip(source_regions.column_names, source_regions.columns)) | columns
        )


def _join_whole_characters(parts: Iterable[bytes]) -> bytes:
    return "".join(part.decode(errors="ignore") for part in parts).encode()


def _strip_removed_runs(
    text: Column, join_parts: Callable[[Iterable[bytes]], bytes]
) -> Column:
    """Strip the `removed` runs and combine the rest with `join_parts`. Text with no such runs stays in the JVM."""

    @F.arrow_udf("binary")
    def strip_runs(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        stripped_texts = [
            data
            and join_parts(
                data[start:end]
                for start, end in zip([0, *run_ends], [*run_starts, len(data)])
            )
            for data, run_starts, run_ends in zip(
                *map(python_values, (texts, starts, ends))
            )
        ]
        return pa.array(stripped_texts, pa.binary())

    text_to_strip = F.when(F.size("removed") > 0, text.cast("binary"))
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return F.coalesce(
        strip_runs.asNondeterministic()(text_to_strip, "removed.start", "removed.end"),
        text.cast("binary"),
    )
