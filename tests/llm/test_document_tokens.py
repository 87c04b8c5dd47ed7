import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, TOKENIZER_DIR, generate_text
from tillbook.llm import chunks
from tillbook.llm.document_tokens import DocumentTokenizer

FRAGMENTS = [*"aSJΣİ '\n.,<=|-7é ̸́̌中", "'ll", "the", "<|endoftext|>"]


def encode(tokenizer, texts):
    encoded = tokenizer.encode(pa.array([text or "" for text in texts], pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoded
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_reference(tokenizer, library_ids, texts):
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


def test_european_script_encoding_matches_reference(tokenizer, library_ids):
    texts = [f"{letter} a{letter}{letter}Z" for letter in map(chr, range(0x530))]
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(chunks, "_PORTION_BYTES", 300)
    texts = [generate_text(random.Random(seed), 30) for seed in range(30)]
    assert encode(tokenizer, texts) == list(map(library_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text()
    hf_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode(DocumentTokenizer(tokenizer_json, end_id=7), EDGE_CASE_TEXTS) == expected
    )
