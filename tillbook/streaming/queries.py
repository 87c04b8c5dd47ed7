"""Shared helpers for streaming jobs: reading the sales line stream, and starting and awaiting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillbook import files, schemas
from tillbook.sinks.output import Output
from tillbook.sources.tables import entry_name, nan_to_null

# Limit files per micro-batch so that a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time.

    Late-arriving files may keep their original timestamp, and by default Spark ignores files over a week old.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )


def stream_sales(
    spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream sales lines from Parquet files as they are added to the sales table."""
    name = entry_name("shop_sales")
    # The file source requires a directory or glob, so wrap a single-file table in a glob pattern.
    path_pattern = (
        name
        if files.is_folder(spark, files.join(tables_dir, name))
        else "{" + name + "}"
    )
    source_path = files.join(files.escape_glob(tables_dir), path_pattern)
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        schemas.DELIVERED_LINE_SCHEMA
    )
    return nan_to_null(
        reader.parquet(source_path).select(*schemas.DELIVERED_LINE_SCHEMA.names)
    )


def append_to_table(df: DataFrame, output: Output, table_name: str) -> DataStreamWriter:
    """Return a writer that appends to a table using Spark's file sink, which commits each batch exactly once."""
    return df.writeStream.format("parquet").option(
        "path", output.path("tables", table_name)
    )


def run_queries(
    output: Output, interval: str | None, **writers: DataStreamWriter
) -> None:
    """Run the named queries, resuming from their checkpoints. If one fails, stop the others.

    Without an `interval`, queries process all available data and terminate. With one, such as '5 minutes',
    they keep running on that trigger. Checkpoints are stored in the output directory alongside their tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=output.path("progress", name)
                )
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
