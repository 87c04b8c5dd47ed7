"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the `documents` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import exact_dedup, language, passages, simhash
from tillbook.llm.progress import Progress
from tillbook.llm.queries import describe_packing, read_repartitioned_documents
from tillbook.plans.workspace import ship_library


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no language match or no letters."""
    ship_library(spark)
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null text is treated as an empty string."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each connected component.

    Two texts are linked if their SimHashes over three-word shingles are within a Hamming distance of 3.
    """
    ship_library(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id, and update `n_chars`.

    A document with no text left is dropped.
    """
    ship_library(spark)
    deduped_df = passages.remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduped_df.filter(F.col("n_chars") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4,096-token sequences. Return one row per document piece, with its position and ids."""
    ship_library(spark)
    return describe_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result as Parquet. Empty input produces empty output.

    Checkpoints are written to `work_dir` if given, otherwise to the cluster's shared directory. With `work_dir`, a
    rerun on the same documents resumes after the last completed stage, so use a new `work_dir` after changing a
    stage or the tokenizer.
    """
    docs = read_repartitioned_documents(spark, sf_dir)
    progress = Progress.of(docs, work_dir)
    for name, stage in STAGES:
        docs = progress.result(name, partial(stage, spark, docs, sf_dir))
    return docs
