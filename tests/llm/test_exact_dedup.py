import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, create_documents_df
from tillbook.llm.exact_dedup import drop_exact_copies, find_exact_copies

LONG_TEXT = "long " * 400_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["hot"] * 60,
    *EDGE_CASE_TEXTS,
    "Hot",
    "hot ",
    "é",
    "é",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
]
ROWS = [
    *enumerate(TEXTS),
    *[(500, "twice")] * 2,
    (500, "same id"),
    (None, "hot"),
    (None, "no id"),
    (501, None),
]


def get_duplicate_ids(text):
    return [doc_id for doc_id, row_text in ROWS if (row_text or "") == (text or "")]


def expected_keep_id(text):
    return max(
        (doc_id for doc_id in get_duplicate_ids(text) if doc_id is not None),
        default=None,
    )


def test_maps_each_row_to_max_id_in_duplicate_group(spark):
    expected = [
        (
            doc_id,
            expected_keep_id(text),
            len(get_duplicate_ids(text)),
            doc_id == expected_keep_id(text),
            sha256(data).hexdigest(),
        )
        for doc_id, text in ROWS
        for data in [(text or "").encode()]
    ]
    assert to_multiset(
        find_exact_copies(create_documents_df(spark, ROWS, partitions=5), salts=2)
    ) == to_multiset(expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = create_documents_df(spark, ROWS)
    colliding_df = find_exact_copies(docs, digest=lambda text: F.length(text) % 2)
    assert to_multiset(colliding_df.drop("digest")) == to_multiset(
        find_exact_copies(docs).drop("digest")
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        (doc_id, text, doc_id, "digest")
        for doc_id, text in ROWS
        if doc_id == expected_keep_id(text)
    }
    assert to_multiset(
        deduped_df.select("doc_id", "text", F.col("tags")["id"], "digest")
    ) == to_multiset(expected)


def test_plan_has_partial_aggregation_before_shuffles_and_no_python_udfs(spark):
    docs = spark.range(9).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"))
    plan = drop_exact_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(digest.*text.*\n.*Aggregate.*partial_",
                plan,
            )
        )
        == 2
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_empty_input(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()
