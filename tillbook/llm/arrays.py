"""NumPy and Arrow helpers for the work within tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive parts with these lengths starts, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches within which none of the keys changes."""
    borders = np.ones(len(keys[0]) + 1, bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=borders[1:-1])
    for key in keys[1:]:
        borders[1:-1] |= key[1:] != key[:-1]
    (at,) = borders.nonzero()
    return at[:-1], at[1:] - at[:-1]


def batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive parts that add up to at most `limit`. A larger part stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1, int(offsets.searchsorted(offsets[first] + limit, "right")) - 1
        )
        yield first, end
        first = end


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the memory of `items` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def python_values(values: pa.Array | pa.ChunkedArray) -> Iterator:
    """The values of a column one by one, so that a batch of long texts is never copied as a whole."""
    return (value.as_py() for value in values)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable `argsort` of keys below 2**32. NumPy sorts values several times faster than it sorts indices."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_bytes: int
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by `keys` into tables of about `min_bytes` that split no group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= min_bytes:
            table = pa.Table.from_batches(held)
            last_group = find_runs(*(table[key].to_numpy() for key in keys))[0][-1]
            if last_group:
                yield table.slice(0, last_group)
            held = table.slice(last_group).to_batches()
            size = 0
    if any(map(len, held)):
        yield pa.Table.from_batches(held)
