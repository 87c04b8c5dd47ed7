import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    reference_embedding_duplicates,
)
from tillbook.llm.embedding_dedup import (
    Quantised,
    find_candidate_pairs,
    find_embedding_duplicates,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_at_cosine(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_exclude_dissimilar_vectors(dimensions):
    rng = np.random.default_rng(dimensions)
    bases = rng.standard_t(2, size=(150, dimensions))
    vectors = np.array(
        [*bases, *(make_vector_at_cosine(rng, base, 0.9 + 1e-9) for base in bases)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidates = find_candidate_pairs(
        Quantised.of(unit_vectors), range(300), range(300), 0.9
    )
    pairs = np.array([(i, j) for i, neighbors in candidates for j in neighbors]).T
    assert set(zip(*(cosines >= 0.9).nonzero())) <= set(zip(*pairs))
    assert cosines[tuple(pairs)].min() > 0.8


@pytest.mark.parametrize("tile_size", [9, 8192])
def test_duplicates_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    bases = list(rng.normal(size=(30, 16)))
    chain = [bases[0]]
    for _ in range(25):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.91))
    borderline = [
        make_vector_at_cosine(rng, base, 0.9 + sign * 1e-10)
        for base in bases
        for sign in (1, -1)
    ]
    vectors = [
        vector.tolist() for vector in [*bases, *chain, *borderline, *[bases[1]] * 60]
    ]
    vectors += [make_vector_at_cosine(rng, bases[2], 0.99).tolist() for _ in range(40)]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, 0.0],
        [3.0, -0.0],
    ] * 2
    rows = [
        *enumerate(vectors),
        (5, vectors[5]),
        (6, vectors[7]),
        (None, vectors[8]),
        (None, [1.0, 2.0, 3.0]),
    ]
    result_df = find_embedding_duplicates(
        create_documents_df(spark, rows, SCHEMA), tile_size=tile_size
    )
    assert to_multiset(result_df) == to_multiset(reference_embedding_duplicates(rows))


def test_counts_all_links_in_large_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 512))
    vectors[:1000] = vectors[0] + 0.33 * rng.normal(size=(1000, 512))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    assert to_multiset(
        find_embedding_duplicates(df).select("vec_id", "n_links")
    ) == to_multiset(enumerate(expected))
    assert expected.max() > 500 and len(set(expected)) > 100


def test_normalization_preserves_direction_at_extreme_magnitudes(spark):
    rows = [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1e300, -1e300])]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert to_multiset(
        find_embedding_duplicates(create_documents_df(spark, rows, SCHEMA))
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(create_documents_df(spark, [], SCHEMA)).isEmpty()
