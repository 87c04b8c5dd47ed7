"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations.

Duplicate texts are aggregated in three stages: within each task, then within each salt, then across salts.
Even a hot key that makes up a third of the corpus is shuffled only once per task, and a reducer receives at most
one row per task in its salt, or one row per salt, for that key. Every stage groups by both the text and its
digest, so a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import select_id_and_text, materialize, pack_row_struct
from tillbook.plans.joins import skew_join

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lower-case hex."""
    return F.sha2(text, 256)


def find_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each input row.

    Texts must match exactly, with null treated as the empty string. The largest id in each group is kept; a null
    id is kept only if its group has no other id. Duplicate rows all count towards `group_size` and get identical
    output. The result is exact for any `digest` function. Empty input yields an empty result.
    """
    hashed_df = select_id_and_text(docs, id_column, text_column).withColumn(
        "digest", digest(F.col("text"))
    )
    groups_df = _aggregate_duplicates(hashed_df, salts).withColumnRenamed(
        "doc_id", "keep_id"
    )
    digest_groups_df = materialize(groups_df.drop("text"), "exact-groups")
    # Groups are keyed on the full text. If no digests collide, join on digest alone to avoid reshuffling the text.
    if digest_groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        joined_df = skew_join(hashed_df.drop("text"), digest_groups_df, ["digest"])
    else:
        joined_df = skew_join(hashed_df, groups_df, ["digest", "text"])
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id in each group.

    Texts are compared as in `find_exact_copies`. If rows tie on both id and text, exactly one is kept.
    """
    hashed_df = select_id_and_text(
        docs, id_column, text_column, pack_row_struct()
    ).withColumn("digest", sha256(F.col("text")))
    # The text is already shuffled as the grouping key, so blank it in the row struct while preserving nulls.
    text_field = F.col("row")[text_column]
    stripped_df = hashed_df.withColumn(
        "row", F.col("row").withField(text_column, F.left(text_field, F.lit(0)))
    )
    deduplicated_df = _aggregate_duplicates(
        stripped_df, salts, F.max_by("row", F.struct("doc_id")).alias("row")
    )
    restored_row = F.col("row").withField(text_column, F.concat(text_field, "text"))
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")


def _aggregate_duplicates(df: DataFrame, salts: int, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct `text` with its `digest`, largest `doc_id`, `group_size` and any `extra_aggs`."""
    aggs = [
        F.max("doc_id").alias("doc_id"),
        F.sum("group_size").alias("group_size"),
        *extra_aggs,
    ]
    # All rows in a partition share a salt, so the partial aggregate before the first shuffle deduplicates locally.
    salted_df = df.withColumns(
        {"salt": F.spark_partition_id() % salts, "group_size": F.lit(1)}
    )
    per_salt_df = salted_df.groupBy("digest", "salt", "text").agg(*aggs)
    return per_salt_df.groupBy("digest", "text").agg(*aggs)
