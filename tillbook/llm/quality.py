"""Classify document quality with gradient-boosted trees over document-level statistics.

`compute_document_statistics` is the only step that reads text. Its compact output is used for both training and
scoring, so text is never shuffled.
"""

import math
import operator
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import python_values
from tillbook.llm.boosting import BoostingConfig, Forest
from tillbook.llm.characters import (
    CharCategory,
    character_kinds,
    iter_code_point_chunks,
)
from tillbook.llm.frames import deterministic_rand, select_id_and_text
from tillbook.plans.joins import skew_join

MAX_TRAINING_ROWS = 100_000
_SENTENCE_ENDS = (".", "!", "?", "。", '"')


def compute_text_statistics(text: str) -> dict[str, float]:
    """Compute length, character distribution, repetition and layout features. All are 0 for empty text."""
    category_counts = np.zeros(len(CharCategory), np.int64)
    for code_points, _ in iter_code_point_chunks(text):
        category_counts += np.bincount(
            character_kinds().take(code_points), minlength=len(CharCategory)
        )
    words = text.lower().split()
    vocabulary = Counter(words)
    word_counts = np.fromiter(vocabulary.values(), np.int64, len(vocabulary))
    word_lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    lines = list(filter(None, map(str.strip, text.splitlines())))
    n_chars = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    word_freqs = word_counts / n_words
    return {
        "log_characters": math.log1p(len(text)),
        "log_words": math.log1p(len(words)),
        **{
            f"{category.name.lower()}_share": count / n_chars
            for category, count in zip(CharCategory, category_counts.tolist())
        },
        "mean_word_length": word_freqs @ word_lengths,
        "longest_word": word_lengths.max(initial=0),
        "short_word_share": word_freqs @ ((word_lengths == 2) | (word_lengths == 3)),
        "plain_word_share": word_freqs
        @ np.fromiter(map(str.isalpha, vocabulary), bool, len(vocabulary)),
        "distinct_word_share": len(vocabulary) / n_words,
        "top_word_share": word_freqs.max(initial=0),
        "relative_word_entropy": -(word_freqs @ np.log(word_freqs))
        / math.log1p(n_words),
        "doubled_word_share": sum(map(operator.eq, words, words[1:])) / n_words,
        "full_stops_per_word": text.count(".") / n_words,
        "words_per_line": len(words) / n_lines,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        "finished_line_share": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
    }


def compute_document_statistics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return `doc_id` and a `statistics` array of `compute_text_statistics` values for each input row.

    Null text is treated as empty. Null and duplicate ids are passed through.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = [
            list(map(float, compute_text_statistics(text).values()))
            for text in python_values(texts)
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id", extract_features("text").alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier to predict the 0/1 `labels` from the output of `compute_document_statistics`.

    Training uses at most `max_training_rows` labelled documents, sampled uniformly by a hash of their ids. Null
    labels and labels with no matching document are ignored, and multiple labels for a document are averaged.
    With no usable labels, the model scores every document 0.5.
    """
    targets = (
        labels.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(label_column).cast("double").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    examples = skew_join(statistics.select("doc_id", "statistics"), targets, ["doc_id"])
    sampled = examples.filter(
        deterministic_rand("doc_id") * examples.count() < max_training_rows
    )
    training_data = (
        sampled.orderBy(deterministic_rand("doc_id"), "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    return boosting.fit(
        _to_feature_matrix(training_data["statistics"].combine_chunks()),
        training_data["label"].to_numpy(),
    )


def score_quality(statistics: DataFrame, model: Forest) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1, for each row from `compute_document_statistics`."""

    @F.arrow_udf("double")
    def predict_scores(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(features)))

    return statistics.select("doc_id", predict_scores("statistics").alias("score"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    num_features = (
        len(statistics[0]) if len(statistics) else len(compute_text_statistics(""))
    )
    return statistics.flatten().to_numpy().reshape(-1, num_features)
