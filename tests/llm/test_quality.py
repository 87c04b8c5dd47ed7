import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tillbook.llm.boosting import BoostingConfig
from tillbook.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def interaction():
    """Return held-out features, their XOR labels and a model fitted on the other half of the data."""
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(float)
    return (
        features[2000:],
        labels[2000:],
        BoostingConfig().fit(features[:2000], labels[:2000]),
    )


def test_boosting_learns_feature_interaction(interaction):
    features, labels, model = interaction
    assert ((model.predict(features) > 0.5) == labels).mean() > 0.95


def test_vectorised_prediction_matches_per_tree_traversal(interaction):
    features, _, model = interaction
    for row, probability in zip(features[:50], model.predict(features[:50])):
        margin = model.prior
        for feature, threshold, leaf_value in zip(
            model.feature, model.threshold, model.leaf_value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf_value[node - len(feature)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_text_statistics_match_known_values():
    stats = compute_text_statistics("Go go GO 42.\nGo go GO 42.\n$")
    assert stats["upper_share"] == 6 / 27 and stats["symbol_share"] == 1 / 27
    assert stats["top_word_share"] == 6 / 9 and stats["doubled_word_share"] == 4 / 9
    assert (
        stats["repeated_line_share"] == 1 / 3 and stats["finished_line_share"] == 2 / 3
    )
    assert set(compute_text_statistics("").values()) == {0}


def test_text_statistics_do_not_truncate_long_text():
    assert (
        compute_text_statistics("a" * 3_000_000 + "7" * 1_000_000)["number_share"]
        == 0.25
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(spark):
    rng = random.Random(1)
    # Low-quality documents are synthetic: a single repeated word.
    rows = [
        (n, generate_text(rng, 80) if n % 2 else f"{generate_text(rng, 1)} " * 80)
        for n in range(200)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), (None, "no id"), rows[1]]
    labels = [*((n, n % 2) for n in range(100)), (1, 0), (2, None), (None, 1), (999, 1)]
    stats_df = compute_document_statistics(create_documents_df(spark, rows))
    model = fit_quality_model(
        stats_df,
        create_documents_df(spark, labels, LABELS_SCHEMA),
        max_training_rows=60,
    )
    scores = score_quality(stats_df, model).collect()
    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(100, 200)
    )


@pytest.mark.parametrize("rows, scores", [([], []), ([(1, "text")], [(1, 0.5)])])
def test_scores_are_neutral_without_labels(spark, rows, scores):
    stats_df = compute_document_statistics(create_documents_df(spark, rows))
    assert to_multiset(
        score_quality(
            stats_df,
            fit_quality_model(stats_df, create_documents_df(spark, [], LABELS_SCHEMA)),
        )
    ) == to_multiset(scores)
