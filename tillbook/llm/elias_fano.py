"""Elias-Fano coding of sorted integers, with random access.

`n` values spanning a range of `u` take at most `2 + log2(u / n)` bits each. The low bits of every value are stored
verbatim. The high bits are stored in unary: value `i` sets bit `high + i` of a bit vector, and is decoded by
selecting the `i`-th set bit. The position of every 128th set bit is sampled to speed up select queries.
"""

import struct
from dataclasses import dataclass

import numpy as np

_SELECT_STEP = 128
_SAMPLE_DTYPE = np.dtype("<u4")
# Header fields: minimum value, value count, size of the high bit vector in bytes, and low bits per value.
_HEADER = struct.Struct("<qIIB")


@dataclass(frozen=True)
class EliasFano:
    """An immutable, non-decreasing sequence of fewer than 2**30 signed 64-bit integers."""

    base: int
    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode values sorted in ascending order. Duplicates and empty input are allowed."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending values")
        offsets = (values - values[:1]).view(np.uint64)
        low_width = max(
            (int(offsets.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        set_bits = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        unary = np.zeros(set_bits.max(initial=-1) + 1, bool)
        unary[set_bits] = True
        low, high = (
            np.packbits(part, bitorder="little")
            for part in (bits[:, :low_width], unary)
        )
        return cls(
            int(values[:1].sum()),
            len(values),
            low_width,
            low,
            high,
            set_bits[::_SELECT_STEP].astype(_SAMPLE_DTYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Create a zero-copy view of the output of `to_bytes`, without decoding the values."""
        base, count, high_bytes, low_width = _HEADER.unpack_from(data)
        low_bytes = -(-count * low_width // 8)
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(base, count, low_width, low, high, samples.view(_SAMPLE_DTYPE))

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and select samples, in that order."""
        header = _HEADER.pack(self.base, self.count, len(self.high), self.low_width)
        return b"".join(
            [header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices `[start, end)`, in time independent of the rest of the sequence."""
        if start >= end:
            return np.zeros(0, np.int64)
        high = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        low_bits = _unpack_bits(
            self.low, start * self.low_width, end * self.low_width
        ).reshape(end - start, self.low_width)
        low = low_bits @ (np.uint64(1) << np.arange(self.low_width, dtype=np.uint64))
        return (high << np.uint64(self.low_width) | low).view(np.int64) + self.base

    def _select(self, start: int, end: int) -> np.ndarray:
        """Return the positions of the set bits ranked `[start, end)`, scanning only between the enclosing samples."""
        sample, num_skipped = divmod(start, _SELECT_STEP)
        next_sample = -(-end // _SELECT_STEP)
        start_bit = int(self.samples[sample])
        stop_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.high)
        )
        return (
            start_bit
            + _unpack_bits(self.high, start_bit, stop_bit).nonzero()[0][
                num_skipped : num_skipped + end - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
