"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

A unit vector `x` is quantised to `s * q` with int8 codes `q`, and `e` is the norm of the quantisation error.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is then at most

    s1 * s2 * (q1 . q2) + e1 + e2 + e1 * e2

Only pairs whose upper bound reaches the threshold are verified in double precision.

Distinct vectors are hash-partitioned into tiles and each pair of tiles is compared in one task, so compute is
quadratic in the number of vectors. A task returns link counts and a spanning forest, never all matching pairs.
Tile pairs are processed in passes, each materialized before the next starts, so that shuffle data on disk stays
a fixed multiple of the input size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import find_connected_components, merge_components
from tillbook.llm.frames import materialize
from tillbook.plans.joins import skew_join

THRESHOLD = 0.9

_MAX_QUANTISED_VALUE = 127
# Safety margin, well above the rounding error from evaluating the bound in single precision.
_ROUNDING_MARGIN = 1e-5
_TILE_OFFSETS_PER_PASS = 8
_ROWS_PER_MATMUL = 128
_VALUES_PER_RECHECK = 1 << 16


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as `scale * codes`. `error` holds the norm of each quantisation error."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        """Quantise each row so that its largest-magnitude component becomes 127 or -127."""
        scale = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            codes, scale, np.linalg.norm(unit_vectors - scale[:, None] * codes, axis=1)
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = THRESHOLD,
    tile_size: int = 8192,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` for each input row.

    Two rows are linked if their cosine similarity is at least `threshold`. Vectors that are null, empty or zero,
    or contain a null or non-finite value, are never linked, nor are vectors of different dimensions. Duplicate
    rows link to each other. A row with a null id is linked normally, but is kept only if every id in its component
    is null. `tile_size` bounds task memory and does not affect the result. Empty input yields an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector = F.col(vector_column)
    input_df = vectors.select(
        F.col(id_column).alias("vec_id"),
        F.when(_is_finite_nonzero(vector), vector).alias("vector"),
    )
    distinct_vectors = input_df.filter(F.col("vector").isNotNull()).groupBy("vector")
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    matches_df = reduce(
        DataFrame.union, _compare_in_passes(nodes_df, threshold, tile_size)
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = find_connected_components(
        matches_df.filter(F.col("node") != F.col("root")).select("node", "root")
    )
    node_stats_df = nodes_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    node_stats_df = node_stats_df.select(
        "vector",
        "first_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    component_ids_df = node_stats_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(
        input_df,
        skew_join(node_stats_df, component_ids_df, ["component"]),
        ["vector"],
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def find_candidate_pairs(
    quantised: Quantised, rows: range, columns: range, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each candidate row with the higher-indexed columns whose similarity upper bound reaches `threshold`."""
    # Integer products are exact in floating point while their sums fit the mantissa, and float BLAS is much faster.
    exact_dtype = (
        np.float32
        if quantised.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    codes = quantised.codes.astype(exact_dtype)
    scale = quantised.scale
    error = quantised.error
    row_thresholds = threshold - _ROUNDING_MARGIN - error
    # The prefilter assumes the worst-case error for the other vector, so it needs only one comparison per product.
    prefilter_thresholds = (
        (row_thresholds - (1 + error) * error.max()) / scale
    ).astype(exact_dtype)
    for start in rows[::_ROWS_PER_MATMUL]:
        row_slice = slice(start, min(start + _ROWS_PER_MATMUL, rows.stop))
        column_slice = slice(max(columns.start, start + 1), columns.stop)
        products = codes[row_slice] @ codes[column_slice].T
        products *= scale[column_slice].astype(exact_dtype)
        prefilter_mask = products >= prefilter_thresholds[row_slice, None]
        for row in np.flatnonzero(prefilter_mask.any(axis=1)).tolist():
            (column_indices,) = prefilter_mask[row].nonzero()
            src = row + row_slice.start
            dst = column_indices + column_slice.start
            is_candidate = (
                products[row].take(column_indices) * scale[src]
                + (1 + error[src]) * error.take(dst)
                >= row_thresholds[src]
            )
            yield src, dst[is_candidate & (src < dst)]


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison rules out both.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _compare_in_passes(
    nodes: DataFrame, threshold: float, tile_size: int
) -> Iterator[DataFrame]:
    """Compare all tile pairs, yielding one materialized result per pass. Each pass covers a set of cyclic offsets."""

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    # Use enough tiles to give every core at least one tile pair.
    num_tiles = (
        max(
            nodes.count() // tile_size,
            math.isqrt(2 * nodes.sparkSession.sparkContext.defaultParallelism),
        )
        + 1
    )
    tiled_df = nodes.select(
        "node",
        "copies",
        "vector",
        F.pmod(F.xxhash64("node"), F.lit(num_tiles)).alias("tile"),
    )
    offsets = range(num_tiles // 2 + 1)
    for start in offsets[::_TILE_OFFSETS_PER_PASS]:
        pass_offsets = {
            sign * offset % num_tiles
            for offset in offsets[start:][:_TILE_OFFSETS_PER_PASS]
            for sign in (1, -1)
        }
        other_tile = (F.col("tile") + F.col("step")) % num_tiles
        tile_pairs_df = tiled_df.withColumn(
            "step", F.explode(F.lit(sorted(pass_offsets)))
        ).withColumns(
            {
                "low": F.least("tile", other_tile),
                "high": F.greatest("tile", other_tile),
                "length": F.size("vector"),
            }
        )
        matches_df = tile_pairs_df.groupBy("low", "high", "length").applyInArrow(
            compare_tile_pair, "node long, links long, root long"
        )
        yield materialize(matches_df, "vector-links")


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Compare two tiles, or a tile with itself. Return each linked `node` with its local `links` count and `root`."""
    tile_pair = tile_pair.sort_by("tile")
    node_ids, copy_counts, tile_ids = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = (
        tile_pair["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(node_ids), -1)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    rows = range(tile_ids.searchsorted(tile_pair["low"][0].as_py(), "right"))
    columns = range(tile_ids.searchsorted(tile_pair["high"][0].as_py()), len(node_ids))

    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    batch_size = _VALUES_PER_RECHECK // vectors.shape[1] + 1
    for row, candidates in find_candidate_pairs(
        Quantised.of(vectors / norms[:, None]), rows, columns, threshold
    ):
        # A vector in a large cluster has thousands of candidates. Verify them in batches that fit the CPU cache.
        dot_products = np.empty(len(candidates))
        for start in range(0, len(candidates), batch_size):
            dot_products[start : start + batch_size] = (
                vectors.take(candidates[start : start + batch_size], axis=0)
                @ vectors[row]
            )
        matches = candidates[
            dot_products / (norms[row] * norms[candidates]) >= threshold
        ]
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
        unmerged = matches[roots[matches] != roots[row]]
        roots = merge_components(roots, np.full(len(unmerged), row), unmerged)
    return pa.table(
        {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
    ).filter(link_counts > 0)
