"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.joins import skew_join
from tillbook.plans.workspace import write_scratch_table


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` that has a neighbour, with its `component`, identified by the minimum node ID."""
    edges = df.filter(F.col(src_col) != F.col(dst_col))
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = write_scratch_table(_small_star(_large_star(edges)), "components")
        if _is_star_forest(edges):
            nodes = F.explode(F.array("high", "low")).alias("node")
            return edges.select(nodes, F.col("low").alias("component")).distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )
