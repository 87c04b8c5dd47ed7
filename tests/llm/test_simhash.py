import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    find_reachable_rows,
    reference_near_duplicates,
    generate_text,
)
from tillbook.llm.components import find_connected_components
from tillbook.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(8)]
    variants = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randint(0, 12))}"
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        originals[0].upper().replace(" ", "\x0b\n"),
        generate_text(rng, 70_000),
        "two words",
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (None, originals[1]),
        (None, "no id at all"),
        (3, "another text, same id"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    for fixed_mask in (0, build_covering_masks(3)[0]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            mask & fixed_mask == fixed_mask and mask != fixed_mask for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_near_duplicates_match_brute_force(spark, rows):
    result = find_near_duplicates(create_documents_df(spark, rows)).collect()
    expected = reference_near_duplicates(rows)
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == to_multiset(expected)
    assert len({component for *_, component in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    sparse_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(500)
    }
    values = np.array(sorted(sparse_fingerprints), np.uint64).view(np.int64)
    components = find_reachable_rows(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= 3
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values.tolist()], "fingerprint long"
    )
    expected = [
        (value, values[component].min())
        for value, component in zip(values, components)
        if len(component) > 1
    ]
    assert to_multiset(
        find_connected_components(link_fingerprints(fingerprints_df, max_bucket=24))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_component_with_one_shuffle(
    spark, configure, rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, component) in zip(rows, reference_near_duplicates(rows))
        if doc_id == component
    }
    assert deduplicated_df.columns == docs_df.columns
    assert (
        "Exchange hashpartitioning(cast"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
