import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOKENIZER_DIR,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tillbook.errors import MalformedInputError
from tillbook.llm.document_tokens import DocumentTokenizer
from tillbook.llm.elias_fano import EliasFano
from tillbook.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)


def get_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20)
    | st.lists(st.integers(0, 50), max_size=400)
)
def test_elias_fano_round_trip(values):
    values.sort()
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert list(encoded) == values
    assert (
        encoded.values(len(values) // 3, len(values)).tolist()
        == values[len(values) // 3 :]
    )


def test_elias_fano_size_is_near_optimal():
    boundaries = np.random.default_rng(1).integers(1, 2500, 50_000).cumsum()
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(encoded) < 2.3 + math.log2(
        boundaries[-1] / len(encoded)
    )
    assert all(
        encoded[index] == boundaries[index]
        for index in (0, 127, 128, 129, 31_337, 49_999)
    )
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_round_trip_preserves_tokens_in_doc_id_order_with_offsets(
    spark, tokenizer, library_ids, tmp_path
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(300)),
        generate_text(rng, 30_000),
    ]
    rows = [
        *enumerate(texts, -20),
        (3, "tie"),
        (3, "tie"),
        (None, "no id"),
        (None, None),
        (2**63 - 1, "last"),
    ]
    rng.shuffle(rows)
    corpus_dir = tmp_path / "a corpus [1]"
    write_token_files(create_documents_df(spark, rows), tokenizer, str(corpus_dir))
    (corpus_dir / "shards" / "00000000-left-by-a-lost-task.tok").write_bytes(
        b"half a shard"
    )

    stored_rows = read_token_files(spark, str(corpus_dir)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, get_token_ids(row)) for row in stored_rows
    ) == to_multiset((i, tuple(library_ids(text))) for i, text in rows)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    expected = [row for row in stored_rows[2:] if 3 <= row.doc_id <= 150]
    assert to_multiset(
        read_token_files(spark, str(corpus_dir), between=(3, 150))
    ) == to_multiset(expected)


def test_task_rolls_over_to_new_shard_at_size_limit(
    spark, tokenizer, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rows = [(doc_id, "a " * 600_000) for doc_id in range(3)]
    write_token_files(
        create_documents_df(spark, rows),
        tokenizer,
        str(tmp_path),
        ids_per_shard=1_000_000,
    )
    assert to_multiset(
        read_manifest(spark, str(tmp_path)).select("n_docs", "start")
    ) == to_multiset([(2, 0), (1, 1_200_002)])


def test_large_ids_are_stored_in_32_bits(spark, tmp_path):
    large_id_tokenizer = DocumentTokenizer(
        (TOKENIZER_DIR / "word_bpe_49k.json").read_text(), end_id=70_000
    )
    write_token_files(
        create_documents_df(spark, [(1, "")]), large_id_tokenizer, str(tmp_path)
    )
    assert get_token_ids(read_token_files(spark, str(tmp_path)).first()) == (70_000,)


def test_truncated_shard_raises():
    with pytest.raises(MalformedInputError):
        TokenShard(pa.BufferReader(b"half a shard"))


def test_empty_input_round_trip(spark, tokenizer, tmp_path):
    write_token_files(create_documents_df(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
