"""Restore archived deliveries to directories of CSV files, to run or replay the file-based jobs."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import files
from tillbook.sources.folders import ESCAPED_NAMES_MARKER, escape_file_name

LINES_PER_FILE = 100_000


def unpack_files(archive_df: DataFrame, folder: str) -> str:
    """Write each row's `content` to `folder/file_name` from the executors, and return `folder`.

    Spark's writers choose their own file names, so the tasks write through PyArrow's file systems, which do
    not use the session's Hadoop configuration. Each file is renamed into place, which makes retried and
    speculative tasks idempotent.
    """
    spark = archive_df.sparkSession
    if not files.exists(spark, files.join(folder, ESCAPED_NAMES_MARKER)):
        files.create_text(spark, folder, ESCAPED_NAMES_MARKER, "")
    folder_uri = files.to_arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        created_dirs = {root}
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = f"{root}/{name}"
                parent = target_path.rpartition("/")[0]
                if parent not in created_dirs:
                    file_system.create_dir(parent)
                    created_dirs.add(parent)
                temp_path = f"{parent}/.{uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.select(["name"])

    escaped_df = archive_df.select(
        escape_file_name(F.col("file_name")).alias("name"), "content"
    )
    escaped_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def unpack_lines(
    archive_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> str:
    """Write an export archived as one row per line to `folder`, and return `folder`.

    A large export is split into several files, each with the header, so no task holds all of it in memory.
    """
    headers_df = archive_df.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header")
    )
    parts_df = (
        archive_df.filter(F.col("line_no") > 1)
        .groupBy(
            "file_name", F.floor((F.col("line_no") - 2) / lines_per_file).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"].alias(
                "lines"
            )
        )
    )
    part_name = F.when(
        F.col("part") > 0, F.format_string("%s.part%d.csv", "file_name", "part")
    )
    contents_df = parts_df.join(headers_df, "file_name", "left").select(
        F.coalesce(part_name, "file_name").alias("file_name"),
        F.concat_ws("\n", F.coalesce("header", F.lit("")), "lines", F.lit("")).alias(
            "content"
        ),
    )
    return unpack_files(contents_df, folder)
