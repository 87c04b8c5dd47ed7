"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`."""

import io
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook import files

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join(get_shared_folder(spark), "tillbook", f"{prefix}-{uuid4().hex}")


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already added or was imported from an archive."""
    package_dir = Path(files.__file__).parent
    zip_name = "tillbook.zip"
    if not package_dir.is_dir() or any(
        uri.endswith(f"/{zip_name}") for uri in spark.sparkContext.listFiles
    ):
        return
    with ZipFile(buffer := io.BytesIO(), "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = new_scratch_path(spark, "library")
    files.create_file(spark, folder, zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(files.to_uri(spark, files.join(folder, zip_name)))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` into a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` as a scratch table and read it back.

    This has more startup overhead than `materialize`, but enables column pruning and gives the planner
    accurate size statistics, which matters for large results and within loops.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
