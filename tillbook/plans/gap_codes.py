"""Delta and varint encoding of non-empty arrays of increasing positive integers, to reduce shuffle size.

An encoded value is a byte array holding the deltas between consecutive integers, seven bits per byte and least
significant bits first. The sign bit is the continuation bit: after a negative byte, the delta continues in the next.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate chunk size for decoding, which bounds task memory and fits in the CPU cache.
_PORTION_BYTES = 32 * 1024


def encoded_width(delta: int) -> int:
    """Return the number of bytes needed to encode a delta."""
    return max(delta.bit_length() - 1, 0) // 7 + 1


def delta_encode(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of increasing positive integer arrays with their encoded form."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            values = chunk[column].flatten().to_numpy()
            offsets = chunk[column].offsets.to_numpy()
            offsets = offsets - offsets[0]
            deltas = np.diff(values, prepend=0)
            deltas[offsets[:-1]] = values[offsets[:-1]]
            widths = np.searchsorted(128 ** np.arange(9), deltas, side="right")
            starts = np.append(0, np.cumsum(widths))
            shifted = np.repeat(deltas, widths) >> 7 * (
                np.arange(starts[-1]) - np.repeat(starts[:-1], widths)
            )
            varint_bytes = ((shifted & 127) - 128 * (shifted > 127)).astype(np.int8)
            encoded = pa.ListArray.from_arrays(
                starts[offsets].astype(np.int32), varint_bytes
            )
            yield chunk.set_column(
                chunk.schema.get_field_index(column), column, encoded
            )

    return df.mapInArrow(
        encode, df.withColumn(column, F.lit(None).cast("array<tinyint>")).schema
    )


def count_intersection(
    df: DataFrame, left: str, right: str, output_col: str
) -> DataFrame:
    """Replace the encoded columns `left` and `right` with `output_col`, the size of their intersection."""

    def decode(encoded: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened decoded values and the length of each decoded array."""
        varint_bytes = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()
        bounds = np.append(0, np.flatnonzero(varint_bytes >= 0) + 1)
        deltas = (varint_bytes[bounds[:-1]] & 127).astype(np.int64)
        pending = np.flatnonzero(np.diff(bounds) > 1)
        byte_index = 1
        while len(pending):
            next_bytes = varint_bytes[bounds[pending] + byte_index]
            deltas[pending] += (next_bytes & 127).astype(np.int64) << 7 * byte_index
            pending = pending[next_bytes < 0]
            byte_index = byte_index + 1
        row_starts = np.searchsorted(bounds, offsets - offsets[0])
        prefix_sums = np.append(0, np.cumsum(deltas))
        sizes = np.diff(row_starts)
        return prefix_sums[1:] - np.repeat(prefix_sums[row_starts[:-1]], sizes), sizes

    def count_matches(chunk: pa.RecordBatch) -> np.ndarray:
        decoded = [decode(chunk[col]) for col in (left, right)]
        stride = max(values.max() for values, _ in decoded) + 1
        keys = np.concatenate(
            [
                values + np.repeat(np.arange(len(sizes)) * stride, sizes)
                for values, sizes in decoded
            ]
        )
        keys.sort(kind="stable")
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] // stride, minlength=len(chunk)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_ids = (
                np.cumsum(
                    sum(batch[col].value_lengths().to_numpy() for col in (left, right))
                )
                // _PORTION_BYTES
            )
            bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            encoded = batch.select([left, right])
            counts = [
                count_matches(encoded.slice(start, end - start))
                for start, end in pairwise(bounds)
            ]
            yield batch.drop_columns([left, right]).append_column(
                output_col, pa.array(np.concatenate(counts))
            )

    return df.mapInArrow(
        process_batches,
        df.drop(left, right).withColumn(output_col, F.lit(None).cast("long")).schema,
    )
