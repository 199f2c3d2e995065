"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. Their low bits are packed contiguously. Value
``i`` sets bit ``i + (value >> low_bits)`` of a second bit vector, so finding the ``i``-th set bit (select) recovers
its high bits. The position of every 64th set bit is sampled as a starting point for that search.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 64
# Value count, low bits per value, and size of the high bit vector in bytes.
_HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence. Its arrays may be views of a memory-mapped file."""

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if (np.diff(values, prepend=0) < 0).any():
            raise ValueError("values must be non-negative and must not decrease")
        low_bits = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        lows = ((values[:, None] >> np.arange(low_bits)) & 1).astype(bool)
        set_bits = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(set_bits.max(initial=-1) + 1, bool)
        highs[set_bits] = True
        return cls(
            len(values),
            low_bits,
            set_bits[::_SAMPLE_STEP].astype("<u4"),
            _pack_bits(lows.ravel()),
            _pack_bits(highs),
        )

    @classmethod
    def from_buffer(cls, buffer, offset: int = 0) -> EliasFano:
        """Deserialize the output of `to_bytes` as a zero-copy view of `buffer`."""
        count, low_bits, high_bytes = struct.unpack_from(_HEADER_FORMAT, buffer, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        samples = np.frombuffer(buffer, "<u4", -(-count // _SAMPLE_STEP), offset)
        lows = np.frombuffer(
            buffer, np.uint8, -(-count * low_bits // 8), offset + samples.nbytes
        )
        highs = np.frombuffer(
            buffer, np.uint8, high_bytes, offset + samples.nbytes + lows.nbytes
        )
        return cls(count, low_bits, samples, lows, highs)

    def to_bytes(self) -> bytes:
        """Serialize the header, select samples, low bits and high bits, in that order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.samples.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the surrounding samples."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start}:{stop} in a sequence of {self.count}")
        sample, num_skipped = divmod(start, _SAMPLE_STEP)
        next_sample = -(-stop // _SAMPLE_STEP)
        first_bit = int(self.samples[sample])
        last_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_bits = (
            first_bit
            + np.flatnonzero(_unpack_bits(self.highs, first_bit, last_bit))[
                num_skipped : num_skipped + stop - start
            ]
        )
        lows = _unpack_bits(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return (set_bits - np.arange(start, stop)) << self.low_bits | lows @ (
            1 << np.arange(self.low_bits)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
