"""Tokenize a corpus by splitting it into word chunks and caching their token ids.

Word-level BPE never merges across word boundaries, so a text's token ids are the concatenation of its chunks' ids.
Texts are split and their chunks dictionary-encoded in Arrow; only uncached chunks are sent to the tokenizer.
"""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import to_binary_array, flatten_bytes, batch_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")

_PORTION_BYTES = 2 << 20
_MAX_REMEMBERED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 64


def _build_byte_table(characters: str) -> bytes:
    return bytes(chr(value) in characters for value in range(256))


_VISIBLE = _build_byte_table(string.ascii_letters + string.digits + string.punctuation)
_LETTER = _build_byte_table(string.ascii_letters)
# Exclude "|" so that special tokens of the form <|name|> are never split.
_WORD_END = _build_byte_table(string.punctuation.replace("|", ""))


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte positions at which concatenated UTF-8 texts, delimited by `offsets`, can be split.

    Boundaries fall at the start and end of each text, before a space adjacent to visible ASCII, before a line feed
    that follows visible ASCII, and between an ASCII letter and punctuation. Each depends only on the byte at that
    position and its two neighbours.
    """
    raw = data.tobytes()
    is_visible, is_letter, is_word_end = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_VISIBLE, _LETTER, _WORD_END)
    )
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (
        is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
        | is_letter[:-1] & is_word_end[1:]
    )
    is_boundary[offsets] = True
    return is_boundary.nonzero()[0]


class ChunkEncoder:
    """Encodes texts with `encode_chunks`, keeping a bounded cache of token ids for short chunks.

    When the encoder is broadcast to the executors, its cache is reused across tasks.
    """

    def __init__(
        self, encode_chunks: Callable[[list[bytes]], list[Sequence[int]]], may_cut: bool
    ):
        self._encode_chunks = encode_chunks
        self._may_cut = may_cut
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode `texts` in batches, yielding each batch's row slice, flattened token ids and row offsets."""
        data, offsets = flatten_bytes(texts)
        for start, end in batch_ranges(offsets, _PORTION_BYTES):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            yield slice(start, end), *self._encode_portion(
                data[offsets[start] : offsets[end]], batch_offsets
            )

    def _encode_portion(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        boundaries = (
            find_chunk_boundaries(data, offsets)
            if self._may_cut
            else np.unique(offsets)
        )
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        packed = self._packed_ids(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, chunk_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            chunk_offsets[boundaries.searchsorted(offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(cache_misses) > _MAX_REMEMBERED_CHUNKS:
            # Frequent chunks tend to be cached early, so evict the most recently added half.
            while len(self._known) > _MAX_REMEMBERED_CHUNKS // 2:
                self._known.popitem()
        encoded = pa.array(
            self._encode_chunks([chunks[index] for index in cache_misses]),
            pa.large_list(pa.uint32()),
        )
        encoded_bytes = to_binary_array(
            encoded.values.to_numpy().astype(TOKEN_ID_DTYPE), encoded.offsets.to_numpy()
        )
        for index, ids in zip(
            cache_misses, encoded_bytes.to_numpy(zero_copy_only=False).tolist()
        ):
            packed[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._known[chunks[index]] = ids
        return packed
