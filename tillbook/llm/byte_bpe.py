"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its own, yields
the same two tokens. Each prefix of a piece therefore has exactly one valid last token, determined by the last
tokens of shorter prefixes. The DP table of these tokens holds the encoding of every prefix at once: appending
bytes only extends it, and an edit leaves all earlier entries unchanged.

Encoding and decoding are row-wise and require no shuffle.
"""

import base64
import math
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)
from tillbook.llm.chunks import ChunkEncoder, find_chunk_boundaries
from tillbook.llm.frames import select_id_and_text, text_or_empty

# Pre-tokenization pattern for the 50k byte-level vocabularies. No match spans a chunk boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PAIRS = 1 << 18


class ByteBpe:
    """A BPE tokenizer whose ids are merge ranks. Requires all 256 bytes, and each merge ranked after its two parts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self.ranks = ranks
        self.pattern = pattern
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for token in sorted(ranks, key=ranks.get):
            self._add(token, ranks[token])

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in files.read_text(spark, path).splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_is_valid_pair"
        }

    def extend(self, last_tokens: list[int], piece: bytes) -> None:
        """Extend a prefix's DP table in place to cover `piece`. Entry `i` is the last token of `piece[:i + 1]`."""
        get_rank = self.ranks.get
        is_valid_pair = self._is_valid_pair
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                token = get_rank(piece[start:end])
                if token is not None and is_valid_pair(last_tokens[start - 1], token):
                    break
            else:
                token = self.ranks[piece[:end]]
            last_tokens.append(token)

    def trace(self, last_tokens: list[int], length: int) -> list[int]:
        """Backtrack through a piece's DP table to get the token ids of its first `length` bytes."""
        ids = []
        while length:
            ids.append(last_tokens[length - 1])
            length -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_all(self, texts: list[bytes]) -> list[list[int]]:
        """Encode each UTF-8 text to token ids. Pieces are sorted so each reuses the previous piece's DP table."""
        pretokenize = regex.compile(self.pattern).findall
        pieces_by_text = [pretokenize(text.decode()) for text in texts]
        ids_by_piece, last_tokens, previous = {}, [], b""
        for piece in sorted({piece for pieces in pieces_by_text for piece in pieces}):
            data = piece.encode()
            del last_tokens[len(os.path.commonprefix((previous, data))) :]
            self.extend(last_tokens, data)
            ids_by_piece[piece], previous = self.trace(last_tokens, len(data)), data
        return [
            [token for piece in pieces for token in ids_by_piece[piece]]
            for pieces in pieces_by_text
        ]

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list gives empty bytes; a null or unknown id raises an error."""
        tokens = self._token_array.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def edit(
        self, ids: Sequence[int], start: int | None, end: int | None, replacement: str
    ) -> list[int]:
        """Return a text's token ids after replacing its bytes from `start` to `end`. `None` means the text's end.

        Only the span between the nearest chunk boundaries that the edit cannot affect is re-encoded.
        """
        data, token_offsets = flatten_bytes(
            self._token_array.take(pa.array(ids, pa.int32()))
        )
        start, end = (
            len(data) if offset is None else min(offset, len(data))
            for offset in (start, end)
        )
        if not 0 <= start <= end:
            raise ValueError(f"Not a range of bytes: {start} to {end}")
        text_offsets = np.array([0, len(data)])
        boundaries = (
            find_chunk_boundaries(data, text_offsets)
            if self.pattern == SPLIT_PATTERN
            else text_offsets
        )
        left = boundaries[boundaries + 1 < start].max(initial=0)
        right = boundaries[boundaries > end].min(initial=len(data))
        (span_ids,) = self.encode_all(
            [
                data[left:start].tobytes()
                + replacement.encode()
                + data[end:right].tobytes()
            ]
        )
        return [
            *ids[: token_offsets.searchsorted(left)],
            *span_ids,
            *ids[token_offsets.searchsorted(right) :],
        ]

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def _is_valid_pair(self) -> Callable[[int, int], bool]:
        return lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)

    def _add(self, token: bytes, rank: int) -> None:
        """Register `token` and its merge rule: the pair that remains after applying all earlier merges to its bytes."""
        self.tokens[rank] = token
        if len(token) <= 1:
            return
        for split in range(1, len(token)):
            pair = self.ranks.get(token[:split]), self.ranks.get(token[split:])
            parts_exist = (split == 1 or pair[0] in self._halves) and (
                split == len(token) - 1 or pair[1] in self._halves
            )
            if parts_exist and self._stay_apart(*pair):
                self._halves[rank], self._merges[pair] = pair, rank
                return
        raise ValueError(f"Token {rank} is not a merge of two earlier tokens")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge would apply across the two tokens' boundary, by undoing their merges latest first."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def encode_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` per input row, plus the bytes `decoded` from them if `round_trip` is set.

    A null or empty text yields no tokens, and there are no special tokens. Runtime is linear in text length,
    even for a single long word. Null and duplicate document ids are passed through.
    """
    encoder = ChunkEncoder(bpe.encode_all, may_cut=bpe.pattern == SPLIT_PATTERN)
    broadcast_encoders = docs.sparkSession.sparkContext.broadcast((bpe, encoder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, chunk_encoder = broadcast_encoders.value
        for batch in batches:
            for rows, flat_ids, offsets in chunk_encoder.encode(batch["text"]):
                ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), flat_ids.astype(np.int32)
                )
                decoded = {"decoded": tokenizer.decode_all(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return select_id_and_text(docs, id_column, text_column).mapInArrow(encode, schema)


def decode_documents(
    encoded: DataFrame, bpe: ByteBpe, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Return `doc_id` and `decoded` bytes per input row. A null list counts as empty; an unknown id fails the job."""
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_bpe.value.decode_all(ids)

    return encoded.select(
        F.col(id_column).alias("doc_id"), decode(ids_column).alias("decoded")
    )


def edit_documents(
    encoded: DataFrame,
    bpe: ByteBpe,
    replacement_column: str,
    start: Column | None = None,
    end: Column | None = None,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each encoded text after replacing its bytes from `start` to `end`.

    The result matches encoding the edited text from scratch. A null or omitted position means the end of the
    text, so by default the replacement is appended. Null ids or a null replacement count as empty. A range
    that is reversed or splits a character fails the job.
    """
    broadcast_bpe = encoded.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def edit(
        ids: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        edits = zip(*map(python_values, (ids, starts, ends, replacements)))
        return pa.array(
            [
                broadcast_bpe.value.edit(token_ids or [], *edit_args)
                for token_ids, *edit_args in edits
            ],
            pa.list_(pa.int32()),
        )

    edited_ids = edit(
        ids_column,
        F.lit(start).cast("long"),
        F.lit(end).cast("long"),
        text_or_empty(replacement_column),
    )
    return encoded.select(F.col(id_column).alias("doc_id"), edited_ids.alias("ids"))
