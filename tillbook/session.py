"""A Spark session with the settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution picks broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark removes a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run or micro-batch has more stages than the default 100 cache entries, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The master, sizes and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark's defaults with `settings`, leaving explicitly configured values unchanged."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for reading and writing one file per shop.

    Spark sizes tasks by bytes, so it would let one task write thousands of small files, and it starts a
    task for every path that it lists.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return with_defaults(spark, settings)


def tuned_for_repetitive_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for highly compressible rows, such as every promotion for every shop.

    Spark sizes tasks by compressed bytes, and such rows take about 30 times as much memory when sorted.
    """
    return with_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    )
