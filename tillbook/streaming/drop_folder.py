"""Ingest sales files as they arrive in the drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook import files, schemas
from tillbook.plans.workspace import cached, write_scratch_table
from tillbook.session import tuned_for_small_files
from tillbook.sinks.output import Output
from tillbook.sources import sales_files
from tillbook.sources.archive import unpack_files
from tillbook.sources.folders import to_file_listing, list_files, relative_file_path
from tillbook.sources.records import rejected
from tillbook.sources.tables import read_sales_archive
from tillbook.streaming.queries import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    run_queries,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def watch_sales_folder(
    spark: SparkSession,
    drop_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each new sales file in a drop folder once, and return a per-shop summary of the loaded data.

    The stream only discovers files. Each micro-batch of up to `files_per_batch` files is passed as a listing to the
    same reader that the batch jobs use. Spark's file source skips empty files and names that start with '_' or
    '.', so a separate scan ingests those at startup and, if `interval` is set, once per interval.
    """
    output = Output.at(spark, output_dir)
    scanned_files = output.stored_table(
        "swept_files", StructType().add("path", StringType())
    )

    def ingest_files(listing_df: DataFrame, batch_name: str) -> None:
        with cached(
            sales_files.read_folder_records(listing_df, drop_dir)
        ) as records_df:
            output.quarantine(
                f"streamed_lines/batch={batch_name}", rejected(records_df)
            )
            output.write_table(
                f"streamed_lines/batch={batch_name}",
                sales_files.to_sales_lines(records_df),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_files(
            write_scratch_table(to_file_listing(batch_df, drop_dir), "arrivals"),
            str(batch_id),
        )

    def ingest_skipped_files(listing_df: DataFrame) -> None:
        skipped_df = listing_df.filter(
            (F.col("size") == 0) | F.col("path").rlike(r"\A[._]")
        )
        new_files_df = skipped_df.filter(
            sales_files.is_delivery(F.col("file_name"))
        ).join(scanned_files.read(), "path", "left_anti")
        if not new_files_df.isEmpty():
            ingest_files(new_files_df, f"sweep-{len(scanned_files.updates())}")
            scanned_files.update(new_files_df)

    initial_listing_df = list_files(spark, drop_dir)
    ingest_skipped_files(initial_listing_df)
    # A glob stops Spark from listing subdirectories, but Hadoop cannot match one against a name with a colon.
    glob_parts = (
        ["*.csv"]
        if initial_listing_df.filter(F.col("path").contains(":")).isEmpty()
        else []
    )
    file_stream_df = (
        create_file_stream_reader(spark, files_per_batch)
        .load(
            files.join(files.escape_glob(drop_dir), *glob_parts),
            "binaryFile",
            _FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        .select(
            relative_file_path(spark, drop_dir, F.col("_metadata.file_path")).alias(
                "path"
            ),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified"),
        )
    )
    writers = {"streamed_lines": file_stream_df.writeStream.foreachBatch(process_batch)}
    if interval:
        timer_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writers["sweeps"] = timer_df.writeStream.foreachBatch(
            lambda *_: ingest_skipped_files(list_files(spark, drop_dir))
        )
    with tuned_for_small_files(spark):
        run_queries(output, interval, **writers)
    return summarize_deliveries_by_shop(
        output.read_table("streamed_lines", schemas.LOADED_LINE_SCHEMA)
    )


def stream_sales_files(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay the archived drop folder through `watch_sales_folder`, ingesting each file once."""
    output = Output.at(spark, output_dir)
    drop_dir = unpack_files(read_sales_archive(spark, tables_dir), output.path("drop"))
    return watch_sales_folder(
        spark, drop_dir, output.root, files_per_batch=files_per_batch
    )


def summarize_deliveries_by_shop(lines_df: DataFrame) -> DataFrame:
    """Return each shop's file, line and day counts, and its first and last sale date."""
    return (
        lines_df.groupBy("shop_id", "source_file", "sale_date")
        .count()
        .groupBy("shop_id")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.sum("count").alias("lines"),
            F.count_distinct("sale_date").alias("days"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
        )
    )
