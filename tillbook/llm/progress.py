"""Checkpoint pipeline stages so that an interrupted run can resume.

Each stage attempt writes a uniquely named table, then commits it with a small marker file that points to it.
Partial output from failed attempts is therefore never read, and nothing needs to be overwritten.
"""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import files
from tillbook.llm.frames import shuffle_cleanup
from tillbook.plans.workspace import new_scratch_path


@dataclass(frozen=True)
class Progress:
    """A checkpoint directory holding the completed stages for one input."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, df: DataFrame, work_dir: str | None) -> "Progress":
        """Return the checkpoints for `df` in `work_dir`, or use a new shared scratch directory if it is None.

        The directory under `work_dir` is named after an order-independent checksum of all rows, so adding,
        deleting or updating an input row starts a new run.
        """
        spark = df.sparkSession
        if work_dir is None:
            return cls(spark, new_scratch_path(spark, "stages"))
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
        row_count, checksum = df.agg(F.count("*"), F.sum(row_hash)).first()
        return cls(
            spark,
            files.join(
                work_dir, f"input-{row_count}-{int(checksum or 0) % (1 << 64):016x}"
            ),
        )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed result, calling `compute` only if no previous attempt has completed."""
        marker_name = f"{stage}.done"
        if not files.exists(self.spark, files.join(self.folder, marker_name)):
            attempt_dir = f"{stage}-{uuid4().hex}"
            df = compute()
            with shuffle_cleanup(self.spark):
                df.write.parquet(files.join(self.folder, attempt_dir))
            files.create_text(self.spark, self.folder, marker_name, attempt_dir)
        committed_dir = files.read_text(
            self.spark, files.join(self.folder, marker_name)
        )
        return self.spark.read.parquet(
            files.escape_glob(files.join(self.folder, committed_dir))
        )
