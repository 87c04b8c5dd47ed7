"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each document is first split into full-length sequences. The remainders are pooled, and each pool is partitioned
into bins of nearly equal size. Some length distributions always pack poorly, such as pieces just over half a
sequence long; only then are the pieces in the smallest bins split again to fill the free space in the others.

Each task tokenizes and packs its own documents, one bounded pool at a time, so no shuffle is needed.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import TOKEN_ID_DTYPE
from tillbook.llm.document_tokens import DocumentTokenizer
from tillbook.llm.frames import select_id_and_text

CAPACITY = 4096
MAX_PADDING = 0.02

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, index: int) -> tuple["_Piece", "_Piece"]:
        """Split the piece into its first `index` tokens and the remainder."""
        byte_offset = index * TOKEN_ID_DTYPE.itemsize
        head = self._replace(length=index, ids=self.ids[:byte_offset])
        return head, self._replace(
            start=self.start + index,
            length=self.length - index,
            ids=self.ids[byte_offset:],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    sequences_per_pool: int = 1024,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens and return one row per document piece.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens` tokens, and its `ids` as
    little-endian uint32 values. It is placed at `offset` in `sequence_id`. Sequences have no gaps, and their ids
    are unique but not consecutive. Null or empty text yields only the EOS token. Every input row is packed,
    including rows with null or duplicate ids. Empty input produces no pieces.

    For any length distribution, a pool's unused capacity is at most the fraction `max_padding` plus less than one
    sequence. A higher `max_padding` splits fewer documents.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("The share of padding must be at least 0 and below 1")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (first_batch := next(batches, None)):
            return
        sequence_ids = count(first_batch["partition"][0].as_py() << 32)
        pool, pool_tokens = [], 0
        for piece in _tokenize_into_pieces(
            chain([first_batch], batches), broadcast_tokenizer.value, capacity
        ):
            pool.append(piece)
            pool_tokens += piece.length
            if pool_tokens >= sequences_per_pool * capacity:
                yield _to_placement_batch(
                    _pack_pool(pool, capacity, max_padding), sequence_ids
                )
                pool, pool_tokens = [], 0
        if pool:
            yield _to_placement_batch(
                _pack_pool(pool, capacity, max_padding), sequence_ids
            )

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_docs = select_id_and_text(docs, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of `pack_documents` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `piece_offsets` and `ids`. Each sequence is padded to `capacity` unless its
    length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins of size `capacity` and return each bin's item indices. No item may exceed `capacity`.

    The bin count starts at its lower bound and grows while any bin overflows. To limit retries, it grows by
    enough bins to hold the overflow or by an eighth of its growth so far, whichever is larger.
    """
    num_bins = lower_bound = -(-sum(lengths) // capacity)
    while True:
        bins = karmarkar_karp(lengths, num_bins)
        _rebalance_bins(bins, lengths, capacity)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return [items for _, items in bins]
        num_bins += max(-(-overflow // capacity), (num_bins - lower_bound) // 8)


def karmarkar_karp(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_bins` subsets with nearly equal sums, as (sum, item indices) pairs.

    Each item starts as its own partial partition. The two partitions with the largest spread between subset sums
    are merged repeatedly until one remains, pairing the largest sums with the smallest to cancel imbalances.
    A partial partition is a heap of its non-empty subsets, so merge cost scales with the smaller partition.
    """
    heap = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(heap),
            heapq.heappop(heap),
        )
        max_load = max(max_load, other_max_load)
        if len(smaller) > len(larger):
            larger, smaller = smaller, larger
        # The smaller partition's largest subsets fill the larger partition's empty bins. The rest merge pairwise.
        smaller.sort()
        num_pairs = max(len(larger) + len(smaller) - num_bins, 0)
        for i in reversed(range(num_pairs)):
            load, items = heapq.heappop(larger)
            items += smaller[i][1]
            smaller[i] = load + smaller[i][0], items
            max_load = max(max_load, smaller[i][0])
        for subset in smaller:
            heapq.heappush(larger, subset)
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(heap, (min_load - max_load, tiebreaker, max_load, larger))
    return heap[0][3] if heap else []


def _rebalance_bins(
    bins: list[tuple[int, list[int]]], lengths: Sequence[int], capacity: int
) -> None:
    """Rebalance each overflowing bin in place against the least-loaded bin that lets both fit within `capacity`."""
    bins.sort()
    while bins and bins[-1][0] > capacity:
        load, items = bins[-1]
        for other_index, (other_load, other_items) in enumerate(bins):
            if load + other_load > 2 * capacity:
                return
            combined_items = items + other_items
            new_bins = karmarkar_karp([lengths[item] for item in combined_items], 2)
            if max(new_bins)[0] <= capacity:
                del bins[-1], bins[other_index]
                for new_load, indices in new_bins:
                    insort(
                        bins, (new_load, [combined_items[index] for index in indices])
                    )
                break


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, capacity: int
) -> Iterator[_Piece]:
    for batch in batches:
        for rows, ids, offsets in tokenizer.encode(batch["text"]):
            for doc_id, doc_token_ids in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                for start in range(0, len(doc_token_ids), capacity):
                    piece = doc_token_ids[start : start + capacity]
                    yield _Piece(
                        doc_id, start, len(piece), len(doc_token_ids), piece.tobytes()
                    )


def _pack_pool(
    pool: list[_Piece], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Pack a pool into sequences and return the pieces in each sequence."""
    partial_pieces = [piece for piece in pool if piece.length < capacity]
    bins = pack_bins([piece.length for piece in partial_pieces], capacity)
    sequences = [[piece] for piece in pool if piece.length == capacity]
    sequences += [
        [partial_pieces[index] for index in sorted(indices)] for indices in bins
    ]
    num_excess = len(sequences) - math.ceil(
        _count_tokens(pool) / (capacity * (1 - max_padding))
    )
    return (
        _redistribute_shortest_sequences(sequences, num_excess, capacity)
        if num_excess > 0
        else sequences
    )


def _redistribute_shortest_sequences(
    sequences: list[list[_Piece]], num_excess: int, capacity: int
) -> list[list[_Piece]]:
    """Redistribute the `num_excess` shortest sequences into the others, emptiest first, splitting pieces to fit."""
    sorted_sequences = sorted(sequences, key=_count_tokens)
    pending_pieces = list(chain.from_iterable(sorted_sequences[:num_excess]))
    target_sequences = sorted_sequences[num_excess:]
    for sequence in target_sequences:
        free_space = capacity - _count_tokens(sequence)
        while pending_pieces and free_space:
            piece = pending_pieces.pop()
            if piece.length > free_space:
                piece, remainder = piece.cut(free_space)
                pending_pieces.append(remainder)
            sequence.append(piece)
            free_space -= piece.length
    return target_sequences


def _count_tokens(pieces: list[_Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _to_placement_batch(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    columns = zip([*_Piece._fields, "sequence_id", "offset"], zip(*rows))
    return pa.record_batch(
        {
            name: pa.array(values, pa.binary() if name == "ids" else pa.int64())
            for name, values in columns
        }
    )
