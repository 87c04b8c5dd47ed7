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
    reference_repeated_passages,
    generate_text,
)
from tillbook.llm.arrays import flatten_bytes
from tillbook.llm.passage_routing import route_windows
from tillbook.llm.passages import find_repeated_passages, remove_repeated_passages
from tillbook.llm.suffix_array import build_suffix_arrays


def collect_repeated_passages(spark, rows, **options):
    result = find_repeated_passages(
        create_documents_df(spark, rows), **options
    ).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes) | st.binary(),
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    expected = [
        offset + i
        for text, offset in zip(texts, offsets)
        for _, i in sorted((text[i:], i) for i in range(len(text)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_passages_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 15_000)
    passage = generate_text(rng, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (100, long_text),
        (101, long_text[20_000:70_000] + " and more"),
        (102, f"[{passage[:49]}]"),
        (103, f"<{passage[100:150]}>"),
        (-7, passage),
        (104, passage),
        (104, passage),
        (104, f"{long_text[:80]}, the same id"),
        (105, generate_text(rng, 30) * 2),
        (None, passage),
        (106, "a" * 3000),
        (107, "a" * 70 + "b" + "a" * 49),
        (2**63 - 1, passage[:50] + long_text[:50]),
    ]
    rng.shuffle(rows)
    assert collect_repeated_passages(spark, rows) == to_multiset(
        reference_repeated_passages(rows)
    )


@pytest.mark.parametrize("window", [6, 50])
def test_deduplicates_frequent_passage_over_multiple_passes(spark, window):
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 6)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, 3),
                    passage,
                    generate_text(rng, 9),
                    line,
                    generate_text(rng, 3),
                ]
            ),
        )
        for doc_id in range(300)
    ]
    rows += [(doc_id, generate_text(rng, 20)) for doc_id in range(300, 600)] + [
        (-1, passage[20:90])
    ]
    assert collect_repeated_passages(
        spark, rows, min_length=window, max_documents=24
    ) == to_multiset(reference_repeated_passages(rows, window))


def test_passages_match_brute_force_on_large_repetitive_texts(spark):
    line = generate_text(random.Random(6), 40)
    rows = [
        (3, f"start {line * 5000} end"),
        (2, line[:150]),
        (4, f"{line * 3000} end"),
        (1, line[100:]),
    ]
    assert collect_repeated_passages(spark, rows) == to_multiset(
        reference_repeated_passages(rows)
    )


def test_routing_skips_unique_text_and_spreads_hot_passage_across_shards(spark):
    rng = random.Random(3)
    passage = rng.randbytes(200)
    rows = [
        (doc_id, 0, 0, rng.randbytes(500) + passage * (doc_id % 3 == 0))
        for doc_id in range(900)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, variant long, start long, data binary"
    ).coalesce(1)
    regions = route_windows(
        pieces_df, window=50, anchor_length=28, max_documents=20, seed=0
    ).collect()
    assert {row.doc_id for row in regions} == set(range(0, 900, 3))
    assert (
        max(
            to_multiset(
                (shard,) for shard, _ in {(row.shard, row.doc_id) for row in regions}
            ).values()
        )
        <= 60
    )


def test_removal_preserves_other_columns_and_valid_utf8(spark):
    passage = generate_text(random.Random(4), 20)
    # In UTF-8, é and è differ only in the last byte, while é and © differ only in the first.
    docs = create_documents_df(
        spark, [(1, f"é{passage}é"), (2, f"A©{passage}èZ"), (3, None), (4, passage)]
    )
    deduped_df = remove_repeated_passages(docs)
    assert (
        to_multiset(deduped_df.drop("text")) == to_multiset(docs.drop("text"))
        and deduped_df.columns == docs.columns
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: f"é{passage}é",
        2: "AZ",
        3: None,
        4: "",
    }


def test_empty_or_unique_input_is_unchanged(spark):
    assert not collect_repeated_passages(spark, [])
    result_df = find_repeated_passages(
        create_documents_df(spark, [(1, generate_text(random.Random(5), 50))])
    )
    assert result_df.filter(F.length("kept") == F.col("n_bytes")).count() == 1
