"""Encode documents as token ids using a tokenizer file from the `tokenizers` library."""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook import files
from tillbook.llm.chunks import ChunkEncoder, find_chunk_boundaries

# Normalizer and pre-tokenizer config for lower-case BPE with end-of-word markers, as stored in a tokenizer file.
# Neither depends on context across a chunk boundary, so such a tokenizer can encode chunks independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches a single Latin or Cyrillic word, for which the steps above reduce to lower-casing and byte-level encoding.
_PLAIN_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+)")
# Byte-level alphabet: visible Latin-1 characters map to themselves, and other bytes to code points from 256 upwards.
_INVISIBLE_BYTES = [
    value for value in range(256) if chr(value) == " " or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = {value: 256 + index for index, value in enumerate(_INVISIBLE_BYTES)}


class DocumentTokenizer:
    """Encodes each text as `tokenizers` does with `add_special_tokens=False`, then appends `end_id`.

    Any tokenizer is supported. Token ids are cached per word if it is known to encode words independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        is_word_level = _treats_words_separately(json.loads(tokenizer_json))
        self._encoder = ChunkEncoder(
            _LazyTokenizer(tokenizer_json, is_word_level), may_cut=is_word_level
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_id: int
    ) -> "DocumentTokenizer":
        """Load a tokenizer file. Executors receive it as a broadcast and do not need access to `path`."""
        return cls(files.read_text(spark, path), end_id)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode `texts` in batches, yielding each batch's row slice, flattened token ids and row offsets."""
        for row_slice, ids, offsets in self._encoder.encode(texts):
            yield row_slice, np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class _LazyTokenizer:
    """Wraps a `Tokenizer` that is built lazily in the process that uses it."""

    def __init__(self, tokenizer_json: str, is_word_level: bool):
        self._definition = tokenizer_json
        self._by_words = is_word_level

    def __call__(self, chunks: list[bytes]) -> list[list[int]]:
        tokenizer = self._tokenizer
        model = self._tokenizer.model

        def encode(text: str) -> list[int]:
            if self._by_words and (word_match := _PLAIN_WORD.fullmatch(text)):
                # Fast path: call the model directly, since preprocessing takes twice as long as the BPE merges.
                byte_level_word = (
                    word_match[1]
                    .lower()
                    .encode()
                    .decode("latin-1")
                    .translate(_BYTE_TO_UNICODE)
                )
                return [token.id for token in model.tokenize(byte_level_word)]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return [encode(chunk.decode()) for chunk in chunks]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _treats_words_separately(config: dict) -> bool:
    def is_chunk_safe(added_token: dict) -> bool:
        token_bytes = np.frombuffer(added_token["content"].encode(), np.uint8)
        is_literal_tag = not (
            added_token["normalized"] or added_token["single_word"]
        ) and re.fullmatch(r"<\S+>", added_token["content"])
        return (
            bool(is_literal_tag)
            and len(find_chunk_boundaries(token_bytes, np.array([0, len(token_bytes)])))
            == 2
        )

    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all(map(is_chunk_safe, config["added_tokens"]))
    )
