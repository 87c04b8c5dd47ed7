"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.workspace import write_scratch_table
from tillbook.session import with_defaults


def text_or_empty(column: str) -> Column:
    """Cast `column` to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and any `extra_columns`."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        *extra_columns
    )


def pack_row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Unpack with `select("row.*")`."""
    return F.struct("*").alias("row")


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each write's shuffle files as soon as the write finishes."""
    return with_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to a shared scratch table that survives executor loss, and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return write_scratch_table(df, label)
