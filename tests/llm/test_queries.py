"""Validate corpus queries on the sample tables against SQL, brute force, tokenizer libraries or held-out labels."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    to_multiset,
    reference_near_duplicates,
    reference_embedding_duplicates,
    reference_repeated_passages,
)
from tests.support import assert_same_table, get_sample_tables_dir
from tillbook.llm import definitions, queries


@pytest.fixture(scope="module")
def tables():
    return get_sample_tables_dir("sf0.01")


def read_table_rows(tables, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{tables}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(tables):
    return sorted(read_table_rows(tables, "documents", "doc_id", "text"))


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.exact_copies, definitions.EXACT_DUPLICATES_SQL, "documents"),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact_copies", "archived_pages"],
)
def test_queries_match_sql_definitions(spark, tables, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/{table}.parquet").create_view(table)
        assert_same_table(
            query(spark, tables).toArrow(), pa.table(connection.sql(statement))
        )


def test_quality_scores_on_held_out_documents(spark, tables, texts):
    scores = queries.quality_scores(spark, tables).collect()
    labels = dict(read_table_rows(tables, "labels", "doc_id", "quality"))
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in texts
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_language_detection_on_held_out_documents(spark, tables):
    predictions = queries.document_languages(spark, tables).collect()
    labels = dict(read_table_rows(tables, "documents", "doc_id", "lang"))
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_near_vectors(spark, tables):
    expected = reference_embedding_duplicates(
        read_table_rows(tables, "embeddings", "vec_id", "embedding")
    )
    assert to_multiset(queries.near_vectors(spark, tables)) == to_multiset(expected)


def test_near_copies(spark, tables, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_near_duplicates(texts)
    ]
    assert to_multiset(queries.near_copies(spark, tables)) == to_multiset(expected)


def test_repeated_passages(spark, tables, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated_bytes),
            len(removed_spans),
            sha256(deduplicated_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated_bytes in reference_repeated_passages(
            texts
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, tables)) == to_multiset(
        expected
    )


def test_byte_bpe_round_trip(spark, tables, texts, tiktoken_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
        for ids in [tiktoken_ids(text)]
    ]
    assert to_multiset(queries.byte_bpe_round_trip(spark, tables)) == to_multiset(
        expected
    )


def test_packed_pieces(spark, tables, texts, library_ids):
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, text in texts
        for ids in [library_ids(text)]
        for start in range(0, len(ids), 4096)
    ]
    chunks_df = queries.packed_pieces(spark, tables)
    assert to_multiset(chunks_df.drop("sequence_id", "offset")) == to_multiset(expected)
    sequence_lengths = [
        length
        for _, length in chunks_df.groupBy("sequence_id").agg(F.sum("length")).collect()
    ]
    assert max(sequence_lengths) <= 4096 < np.mean(sequence_lengths) / 0.98


def test_stored_tokens(spark, tables, texts, library_ids):
    encoded = [library_ids(text) for _, text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(texts, offsets, encoded)
    ]
    assert to_multiset(queries.stored_tokens(spark, tables)) == to_multiset(expected)
