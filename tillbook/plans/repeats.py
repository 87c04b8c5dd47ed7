"""Run-length encoded rows: duplicates are stored as one row with a repeat count and expanded only on output."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The column holding the number of identical rows (at least one) that a row represents.
REPEAT_COUNT_COLUMN = "_repeats"

_ROWS_PER_BATCH = 10_000


def expand_repeats(df: DataFrame) -> DataFrame:
    """Expand each row by its repeat count. Return `df` unchanged if it has no repeat count column."""
    if REPEAT_COUNT_COLUMN not in df.columns:
        return df
    return df.withColumn(
        REPEAT_COUNT_COLUMN, F.explode(F.sequence(F.lit(1), REPEAT_COUNT_COLUMN))
    ).drop(REPEAT_COUNT_COLUMN)


def repeated_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Expand an Arrow batch like `expand_repeats`, preserving order and bounding batch size for any repeat count."""
    if REPEAT_COUNT_COLUMN not in batch.schema.names or not batch.num_rows:
        yield batch
        return
    run_ends = np.cumsum(batch[REPEAT_COUNT_COLUMN].to_numpy())
    values = batch.drop_columns([REPEAT_COUNT_COLUMN])
    for start in range(0, run_ends[-1], _ROWS_PER_BATCH):
        positions = np.arange(start, min(start + _ROWS_PER_BATCH, run_ends[-1]))
        yield values.take(np.searchsorted(run_ends, positions, side="right"))
