"""Joins that stay parallel when the join key is heavily skewed.

Nothing in this library forces a broadcast. Spark broadcasts a side that is smaller than
`spark.sql.autoBroadcastJoinThreshold` and shuffles both sides otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the skewed partitions of `df`.

    Spark splits a skewed partition only if both sides are shuffled specifically for this join and no downstream
    step relies on the join's partitioning. That fails in the common case of a lookup aggregated by the join
    key. Also joining on a hash of the key gives the join a partitioning that no other operator shares.
    The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def distinct_values(df: DataFrame, column: Column | str) -> Column:
    """Return a scalar subquery for the sorted distinct values of a low-cardinality column, such as a date.

    Exploding the array densifies a report without a join and without shuffling the report's rows.
    """
    return df.agg(F.sort_array(F.collect_set(column))).scalar()
