"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each language's
examples are clustered with spherical k-means, so different styles or scripts get separate centroids. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that score is too low.

The rejection threshold depends on text length: `n` n-grams sampled from a language reach a similarity of only
about `sqrt(n / (n + noise))` with its centroid, where `noise` is estimated per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import python_values, find_runs
from tillbook.llm.characters import (
    CharCategory,
    character_kinds,
    iter_code_point_chunks,
)
from tillbook.llm.frames import deterministic_rand, text_or_empty, pack_row_struct

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.4
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16

_HASH_FACTOR = np.uint32(0x9E3779B1)
_MAX_KMEANS_PASSES = 20
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a matrix with one centroid per column, and each centroid's language and noise estimate."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: list[float]

    def predict(
        self, text: str, min_relative_similarity: float
    ) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the text is rejected."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        features, counts = ngram_counts(text)
        cosines = _compute_normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        n = int(counts.sum())
        return (
            self.languages[nearest],
            cosine,
            cosine < min_relative_similarity * (n / (n + self.noise[nearest])) ** 0.5,
        )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a language identifier on labelled documents. Rows with a null label or no letters are ignored.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted in a single
    task, on a hash-based sample of at most `max_examples_per_language` distinct texts. Each centroid uses
    256 KB on every executor, so more than `max_languages` distinct labels raises `ValueError`.
    """
    labelled_df = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    if not language_counts:
        return LanguageModel(
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((NUM_FEATURES, 0), np.float32),
            [],
            [],
        )
    idf = _compute_idf(labelled_df)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        texts = python_values(examples.sort_by("draw")["text"])
        centroids, noise = _fit_spherical_kmeans(
            list(map(ngram_counts, texts)), idf, centroids_per_language
        )
        language = examples["lang"][0].as_py()
        return pa.Table.from_pylist(
            [{"lang": language, "noise": noise, "centroid": row} for row in centroids.T]
        )

    num_distinct_texts = F.create_map(
        *(F.lit(value) for row in language_counts for value in row)
    )[F.col("lang")]
    centroid_table = (
        labelled_df.withColumn("draw", deterministic_rand("text"))
        .filter(F.col("draw") * num_distinct_texts < max_examples_per_language)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= max_examples_per_language)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, noise double, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        centroid_table["lang"].to_pylist(),
        centroid_table["noise"].to_pylist(),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected` for each input row.

    A text is rejected if its score is below `min_relative_similarity` times the expected score for its length.
    The nearest language is still reported, with ties broken alphabetically. A text that is null or has no
    letters is labelled `und`, scores 0 and is rejected. A model with no languages also labels all other texts
    `und`, but does not reject them. Null and duplicate ids are passed through.
    """
    prediction = _predict_language(
        docs.sparkSession, model, text_column, min_relative_similarity
    )
    return docs.select(F.col(id_column).alias("doc_id"), prediction).select(
        "doc_id", "prediction.*"
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the others unchanged."""
    prediction = _predict_language(
        docs.sparkSession, model, text_column, min_relative_similarity
    )
    return (
        docs.select(pack_row_struct(), prediction)
        .filter(~F.col("prediction.rejected"))
        .select("row.*")
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams and their counts for the full text, lower-cased with non-letters masked."""
    chunks = iter_code_point_chunks(f" {text.lower()} ", overlap=MAX_NGRAM_LENGTH - 1)
    hashes = np.sort(_hash_ngrams(*next(chunks)))
    starts, counts = find_runs(hashes)
    features = hashes[starts]
    for chunk in chunks:
        totals = np.bincount(_hash_ngrams(*chunk), minlength=NUM_FEATURES)
        totals[features] += counts
        (features,) = totals.nonzero()
        counts = totals[features]
    return features, counts


def _predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text_column: str,
    min_relative_similarity: float,
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text, min_relative_similarity)
                for text in python_values(texts)
            ],
            _PREDICTION_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in each filter on its result.
    return predict.asNondeterministic()(text_or_empty(text_column)).alias("prediction")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps word characters to their own code point and all others to 0."""
    categories = character_kinds()
    return np.arange(len(categories), dtype=np.uint32) * (
        categories <= CharCategory.MARK
    )


def _hash_ngrams(code_points: np.ndarray, chunk_length: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the first `chunk_length` code points.

    N-grams with no letters hash to 0 and are dropped.
    """
    letters = _build_letter_table().take(code_points)
    hashes_by_length = [letters * _HASH_FACTOR]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes_by_length[-1][:-1]
        hashes_by_length.append(
            (
                (prefix_hashes ^ (prefix_hashes >> 15))
                + letters[length:] * (2 * length + 1)
            )
            * _HASH_FACTOR
        )
    hashes = np.concatenate([hashes[:chunk_length] for hashes in hashes_by_length])
    return hashes[hashes != 0] // ((1 << 32) // NUM_FEATURES)


def _compute_normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights.

    Each task accumulates document frequencies in one array, with an extra final element for the document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[NUM_FEATURES] += len(batch)
            for text in python_values(batch["text"]):
                doc_freqs[ngram_counts(text)[0]] += 1
        (features,) = doc_freqs.nonzero()
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), NUM_FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_spherical_kmeans(
    examples: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means on one language's n-gram counts. Return the centroids as columns and a noise estimate."""
    vectors = [
        (features, _compute_normalized_tfidf(features, counts, idf))
        for features, counts in examples
    ]
    assignments = np.arange(len(vectors)) % k
    for _ in range(_MAX_KMEANS_PASSES):
        sums = np.zeros((NUM_FEATURES, k), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        centroids = sums / np.linalg.norm(sums, axis=0).clip(min=1e-9)
        cosines = np.array(
            [
                weights @ centroids.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        previous_assignments = assignments
        assignments = cosines.argmax(axis=1)
        if np.array_equal(previous_assignments, assignments):
            break
    lengths = np.array([counts.sum() for _, counts in examples])
    # Use leave-one-out (LOO) similarity; otherwise a small sample would look like a perfect fit.
    total = sums.sum(axis=1, dtype=np.float64)
    loo_dot_products = (
        np.array([weights @ total[features] for features, weights in vectors]) - 1
    )
    loo_cosines = (
        loo_dot_products
        / np.sqrt((total @ total - 2 * loo_dot_products - 1).clip(min=1e-9))
    ).clip(0.05, 1)
    # Drop very small clusters: they are typically mislabelled examples and would capture texts in their true language.
    has_min_support = np.bincount(assignments, minlength=k) >= len(vectors) / (4 * k)
    return centroids[:, has_min_support], float(
        np.median(lengths * (1 / loo_cosines**2 - 1))
    )
