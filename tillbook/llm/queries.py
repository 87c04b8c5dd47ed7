"""Queries that run each corpus operator with production settings on a full table in `tables_dir`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language,
    packing,
    passages,
    quality,
    simhash,
    token_files,
    warc,
)
from tillbook.llm.document_tokens import DocumentTokenizer
from tillbook.llm.frames import materialize
from tillbook.plans.workspace import new_scratch_path, ship_library
from tillbook.sources.tables import entry_name

QUALITY_THRESHOLD = 0.3
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `pages`, and ship the operator code to the executors."""
    ship_library(spark)
    return spark.read.parquet(
        files.escape_glob(files.join(tables_dir, entry_name(table_name)))
    )


def read_repartitioned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read `documents`, repartitioning if needed to spread CPU-heavy text processing across all cores.

    Spark cannot split a row group, so a single-file table no larger than one row group is repartitioned. The size
    limit keeps that shuffle small. Other tables keep their input partitioning.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = files.join(tables_dir, entry_name("documents"))
    if files.is_folder(spark, path) or files.file_size(spark, path) > _ROW_GROUP_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out a fifth of documents from training."""
    is_held_out = _in_fold(folds=5, fold=0)
    statistics = materialize(
        quality.compute_document_statistics(
            read_repartitioned_documents(spark, tables_dir)
        ),
        "statistics",
    )
    model = quality.fit_quality_model(
        statistics, read_table(spark, tables_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = quality.score_quality(statistics, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and duplicate group."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, tables_dir, "embeddings")
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in a new directory, then read it back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    warc.archive_pages(read_table(spark, tables_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        warc.header_field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    duplicates = simhash.find_near_duplicates(
        read_repartitioned_documents(spark, tables_dir)
    )
    return duplicates.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    bpe = byte_bpe.ByteBpe.from_file(
        spark, _resolve_tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE)
    )
    return byte_bpe.encode_documents(
        read_repartitioned_documents(spark, tables_dir), bpe, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return describe_packing(
        read_table(spark, tables_dir, "documents"), tokenizer_dir
    ).drop("ids")


def describe_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the production tokenizer and return each piece's position, token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, _load_word_tokenizer(docs.sparkSession, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining bytes."""
    return passages.find_repeated_passages(
        read_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language, holding out a third of documents from training."""
    is_held_out = _in_fold(folds=3, fold=1)
    docs = read_repartitioned_documents(spark, tables_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    duplicates = exact_dedup.find_exact_copies(
        read_table(spark, tables_dir, "documents")
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def stored_tokens(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files in a new directory, then read them back and return per-document metadata."""
    tokens_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(
        docs, _load_word_tokenizer(spark, tokenizer_dir), tokens_dir
    )
    tokenized_docs = token_files.read_token_files(spark, tokens_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    """Resolve `filename` in `tokenizer_dir`, defaulting to the local path in the TOKENIZER_DIR environment variable."""
    return files.join(
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}",
        filename,
    )


def _load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None
) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        spark, _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )


def _in_fold(folds: int, fold: int) -> Column:
    """Return a deterministic fold membership predicate based on a checksum of `doc_id`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
