"""Write and read shop-partitioned datasets on a mounted file system.

On such a file system, Hadoop spawns a `chmod` process for every directory, file and checksum file, which takes many
times longer than writing a shop's rows. Spark therefore groups and sorts the rows as usual, but its tasks open the
files through PyArrow. Listing also runs in tasks, because Spark's readers would collect every file name on the driver.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillbook import files
from tillbook.plans.repeats import REPEAT_COUNT_COLUMN, repeated_batches

# Spark's partition directory name for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCHES_PER_ROW_GROUP = 16
_TASKS_PER_CORE = 2


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether tasks can open `path` as a local file, without the session's Hadoop configuration."""
    return files.to_uri(spark, path).startswith("file:")


def encode_csv_line(
    record: Column, schema: StructType, options: Mapping[str, str]
) -> Column:
    """Encode a record as the bytes of a newline-terminated CSV line, matching the output of `to_csv`.

    `to_csv` works character by character, so all-string records that need no quoting use `concat_ws` as a fast path.
    """
    line = F.to_csv(record, options)
    if all(field.dataType == StringType() for field in schema):
        values = [record[name] for name in schema.names]
        concatenated = F.concat(*values)
        use_fast_path = F.is_valid_utf8(concatenated) & ~values[0].startswith("#")
        for special_char in '",\r\n':
            use_fast_path &= ~concatenated.contains(special_char)
        for value in values:
            use_fast_path &= F.octet_length(value) > 0
        line = F.when(use_fast_path, F.concat_ws(",", *values)).otherwise(line)
    return F.concat(line, F.lit("\n")).cast("binary")


def _get_values_buffer(values: pa.Array) -> pa.Buffer:
    """Return the values of a binary array as one contiguous, zero-copy buffer."""
    _, offsets_buffer, data_buffer = values.buffers()
    offset_type = pa.int64() if pa.types.is_large_binary(values.type) else pa.int32()
    offsets = pa.Array.from_buffers(
        offset_type, len(values) + 1, [None, offsets_buffer], offset=values.offset
    )
    return data_buffer[offsets[0].as_py() : offsets[-1].as_py()]


def written_by_tasks(
    rows: DataFrame,
    path: str,
    levels: Mapping[str, Callable[[Any], Any]],
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Return an empty DataFrame that, when evaluated, writes `rows` under `path` as `partitionBy(*levels)` would.

    `levels` maps each partition column to a function that converts its value to the directory's partition value.
    Within a task, the rows for a directory must be contiguous. Save the result to `path`, so that Spark overwrites
    existing output before the tasks start and writes the success marker after they finish. Each file is named after
    its Spark partition ID and renamed into place, so task retries are idempotent. Rows with a repeat count are
    formatted once and expanded on write.
    """
    spark = rows.sparkSession
    uri = files.to_arrow_uri(spark, path)
    schema = rows.drop(*levels, REPEAT_COUNT_COLUMN).schema
    data_columns = schema.names

    def write_parquet(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
        is_large = len(row_group) == _BATCHES_PER_ROW_GROUP
        with pq.ParquetWriter(
            stream, row_group[0].schema, store_schema=False, write_statistics=is_large
        ) as writer:
            while row_group:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))

    def write_csv(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        stream.write(f"{header}\n".encode())
        for batch in batches:
            stream.write(_get_values_buffer(batch["line"]))

    write_fn = write_parquet
    if file_format == "csv":
        header = (
            spark.range(1)
            .select(F.to_csv(F.struct(*map(F.lit, data_columns)), options))
            .first()[0]
        )
        record = F.struct(
            *(F.col(f"`{name.replace('`', '``')}`") for name in data_columns)
        )
        other_columns = (name for name in rows.columns if name not in data_columns)
        write_fn, rows = write_csv, rows.select(
            encode_csv_line(record, schema, options).alias("line"), *other_columns
        )

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in chain.from_iterable(map(repeated_batches, batches)):
            keys, data = {level: batch[level] for level in levels}, batch.drop_columns(
                list(levels)
            )
            run_ends = {
                end
                for key in keys.values()
                for end in pc.run_end_encode(key).run_ends.to_pylist()
            }
            for start, end in pairwise(sorted({0, *run_ends})):
                values = {
                    level: levels[level](key[start].as_py())
                    for level, key in keys.items()
                }
                segments = (
                    f"{k}={_HIVE_DEFAULT_PARTITION if v in (None, '') else quote(str(v), safe='')}"
                    for k, v in values.items()
                )
                yield "/".join(segments), data.slice(start, end - start)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_name = f"part-{TaskContext.get().partitionId():05d}.{file_format}"
        for partition_dir, slices in groupby(
            split_by_partition(batches), itemgetter(0)
        ):
            file_system.create_dir(f"{root}/{partition_dir}")
            temp_path = f"{root}/{partition_dir}/.{uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=64 * 1024
            ) as stream:
                write_fn(stream, map(itemgetter(1), slices))
            file_system.move(temp_path, f"{root}/{partition_dir}/{file_name}")
        yield from ()

    return rows.mapInArrow(write_files, rows.schema)


def read_on_executors(
    spark: SparkSession, folders: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read all files under a few shop-partitioned directories, resolving the columns of `schema` by name."""
    is_csv = file_format == "csv"
    file_schema = StructType(
        [
            StructField(field.name, StringType() if is_csv else field.dataType)
            for field in schema
        ]
    )
    arrow_schema = to_arrow_schema(file_schema)
    column_names = schema.names
    locations = [
        FileSystem.from_uri(files.to_arrow_uri(spark, folder)) for folder in folders
    ]
    if not locations:
        return spark.createDataFrame([], schema)
    file_system = locations[0][0]

    def list_paths(parents_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = [
                    info.path
                    for parent in batch["path"].to_pylist()
                    for info in file_system.get_file_info(
                        FileSelector(parent, recursive=recursive)
                    )
                    if info.is_file == recursive
                    and not info.base_name.startswith((".", "_"))
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

        num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        return parents_df.mapInArrow(list_entries, "path string").repartition(
            num_partitions, "path"
        )

    def read_file(file: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        if not is_csv:
            return pq.ParquetFile(file).iter_batches(
                columns=column_names, use_threads=False
            )
        convert_options = csv.ConvertOptions(
            column_types=arrow_schema,
            include_columns=column_names,
            check_utf8=False,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        parse_options = csv.ParseOptions(newlines_in_values=True)
        return csv.open_csv(
            file, csv.ReadOptions(use_threads=False), parse_options, convert_options
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_file(path) as file:
                for file_batch in read_file(file):
                    yield pa.record_batch(
                        [file_batch[name] for name in column_names], schema=arrow_schema
                    )

    roots_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([path for _, path in locations])).alias("path")
    )
    shop_dirs_df = list_paths(roots_df.repartition(len(locations)), recursive=False)
    raw_df = list_paths(shop_dirs_df, recursive=True).mapInArrow(
        read_files, file_schema
    )
    return raw_df.select(
        *(
            raw_df[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )
