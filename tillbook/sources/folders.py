"""List a directory and read its text files, tracking the source file of every row.

Spark's built-in readers skip empty files and names that start with '_' or '.', always traverse subdirectories, and
keep the file listing on the driver. Here one executor lists the directory once, and the listing is saved as a table
that many tasks read. Both steps use PyArrow's file systems, which do not use the session's Hadoop configuration.
"""

import io
from collections.abc import Iterator
from itertools import count
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.plans.workspace import write_scratch_table

# Block size for splitting large files, and the approximate input size per task.
BLOCK_BYTES = 16 * 1024 * 1024
# Estimated cost of opening a file, in bytes that could be read in the same time.
_OPENING_BYTES = 64 * 1024

# Marker file for a directory written by this library, with `_NAME_ESCAPES` applied to its file names.
ESCAPED_NAMES_MARKER = ".escaped-names"
# Prevent path traversal and escape ':', which Hadoop paths cannot contain. Escaping '%' makes this reversible.
_NAME_ESCAPES = (
    ("%", "%", "%25"),
    (":", ":", "%3A"),
    (r"(?<![^/])\.", ".", "%2E"),
)


def escape_file_name(name: Column) -> Column:
    """Escape a relative file name so it is valid on any file system and cannot point outside its directory."""
    for pattern, _, escape in _NAME_ESCAPES:
        name = F.regexp_replace(name, pattern, escape)
    return name


def relative_file_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a percent-encoded file URI to a path relative to `folder`."""
    root = unquote(urlsplit(files.to_uri(spark, folder)).path).rstrip("/")
    encoded_path = F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    return F.substr(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
        F.lit(len(root) + 2),
    )


def to_file_listing(files_df: DataFrame, folder: str) -> DataFrame:
    """Convert the `path`, `size` and `modified` time of files in `folder` to the `list_files` schema."""
    name = F.col("path")
    if files.exists(files_df.sparkSession, files.join(folder, ESCAPED_NAMES_MARKER)):
        for _, character, escape in reversed(_NAME_ESCAPES):
            name = F.replace(name, F.lit(escape), F.lit(character))
    received_at = F.col("modified").cast("timestamp_ntz")
    return files_df.select(
        name.alias("file_name"), received_at.alias("received_at"), "path", "size"
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List every file in `folder` with its `file_name`, modification time (`received_at`), `path` and `size`.

    The listing is materialized, so all downstream steps and retries see the same files. No file is opened.
    """
    folder_uri = files.to_arrow_uri(spark, folder)

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        infos = [
            info
            for info in file_system.get_file_info(
                FileSelector(root, recursive=recursive)
            )
            if info.is_file
        ]
        columns = {
            "path": pa.array(
                [info.path.removeprefix(root).lstrip("/") for info in infos],
                pa.string(),
            ),
            "size": pa.array([info.size for info in infos], pa.int64()),
            "modified": pa.array(
                [info.mtime for info in infos], pa.timestamp("us", "UTC")
            ),
        }
        yield from pa.table(columns).to_batches(max_chunksize=100_000)

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_folder, "path string, size long, modified timestamp"
    )
    is_marker = F.col("path").isin(ESCAPED_NAMES_MARKER, f".{ESCAPED_NAMES_MARKER}.crc")
    return write_scratch_table(
        to_file_listing(files_df.filter(~is_marker), folder), "listing"
    )


def read_blocks(
    listing_df: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files as line-aligned blocks with `file_name`, `received_at`, `heading` and `content`.

    A file's first block has a null `heading` and extends at least through the first non-blank line. That line is
    the `heading` of all later blocks, so each can be parsed independently. An empty file yields one empty block.
    """
    spark = listing_df.sparkSession
    folder_uri = files.to_arrow_uri(spark, folder)

    def read_block(file: io.BufferedReader, start: int) -> tuple[bytes | None, bytes]:
        header = file.readline().removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}".encode())
        while header.isspace():
            header = file.readline()
        header_end = file.tell()
        if start > header_end:
            file.seek(start - 1)
            file.readline()
        elif start == 0:
            file.seek(0)
        content = file.read(max(max(start + block_bytes, header_end) - file.tell(), 0))
        if content and not content.endswith(b"\n"):
            content += file.readline()
        return header if start else None, content

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row_index, path, start in zip(
                count(), batch["path"].to_pylist(), batch["start"].to_pylist()
            ):
                with io.BufferedReader(
                    file_system.open_input_file(f"{root}/{path}")
                ) as file:
                    arrays = [
                        pa.array([text], pa.binary())
                        for text in read_block(file, start)
                    ]
                metadata = batch.slice(row_index, 1).select(
                    ["file_name", "received_at"]
                )
                yield pa.record_batch(
                    [*metadata.columns, *arrays],
                    [*metadata.column_names, "heading", "content"],
                )

    cost_bytes = listing_df.agg(F.sum(F.col("size") + _OPENING_BYTES)).first()[0] or 0
    num_partitions = max(
        cost_bytes // block_bytes,
        min(cost_bytes // _OPENING_BYTES, spark.sparkContext.defaultParallelism),
        1,
    )
    block_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
    )
    return (
        listing_df.withColumn("start", F.explode(block_offsets))
        .repartition(num_partitions)
        .mapInArrow(
            read_partition,
            "file_name string, received_at timestamp_ntz, heading binary, content binary",
        )
        .withColumns(
            {name: F.col(name).cast("string") for name in ("heading", "content")}
        )
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
