import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tillbook.llm.byte_bpe import (
    ByteBpe,
    decode_documents,
    edit_documents,
    encode_documents,
)
from tillbook.llm.chunks import ChunkEncoder

TEXTS = st.text("at he's\n\t.,|-0é ́\x1c中🙂", max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_chunked_encoding_matches_tiktoken(bpe, tiktoken_ids, texts):
    for row_slice, ids, offsets in ChunkEncoder(bpe.encode_all, may_cut=True).encode(
        pa.array(texts, pa.string())
    ):
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
            map(tiktoken_ids, texts[row_slice])
        )


@settings(deadline=None)
@given(st.text("abehnort", min_size=1, max_size=40))
def test_incrementally_built_table_encodes_every_prefix(bpe, tiktoken_ids, word):
    table = []
    bpe.extend(table, word[: len(word) // 2].encode())
    bpe.extend(table, word.encode())
    assert all(
        bpe.trace(table, length) == tiktoken_ids(word[:length])
        for length in range(len(word) + 1)
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencoding(
    bpe, tiktoken_ids, prefix, old, new, suffix
):
    start = len(prefix.encode())
    end = len((prefix + old).encode())
    assert bpe.edit(
        tiktoken_ids(prefix + old + suffix), start, end, new
    ) == tiktoken_ids(prefix + new + suffix)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, bpe, tiktoken_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 400_000),
        "ab" * 20_000,
        "-" * 999,
        " " * 300 + "x",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), bpe, round_trip=True
    )
    expected = [
        (doc_id, tuple(tiktoken_ids(text)), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    ) == to_multiset(expected)
    assert to_multiset(decode_documents(encoded_df, bpe)) == to_multiset(
        (doc_id, data) for doc_id, _, data in expected
    )


def test_edit_documents_appends_and_replaces_text(spark, bpe, tiktoken_ids):
    rows = [
        (1, tiktoken_ids("a good under"), "standing"),
        (2, None, "new"),
        (3, tiktoken_ids("as it was"), None),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>, more string")
    appended = dict(edit_documents(encoded_df, bpe, "more").collect())
    replaced = dict(
        edit_documents(encoded_df, bpe, "more", F.lit(2), F.lit(6)).collect()
    )
    assert list(appended.values()) == list(
        map(tiktoken_ids, ["a good understanding", "new", "as it was"])
    )
    assert list(replaced.values()) == list(
        map(tiktoken_ids, ["a standing under", "new", "aswas"])
    )


def test_rejects_invalid_vocabularies_and_token_ids(bpe):
    single_bytes = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        ByteBpe({**single_bytes, b"abc": 256})
    with pytest.raises(ValueError, match="null"):
        bpe.decode_all(pa.array([[1, None]], pa.list_(pa.int32())))
    assert bpe.decode_all(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]


def test_empty_input(spark, bpe):
    assert encode_documents(create_documents_df(spark, []), bpe).isEmpty()
