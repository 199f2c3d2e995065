"""NumPy utilities used inside Spark tasks: hashing, ragged arrays and key lookups.

A ragged array is a flat array of values plus `offsets`, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def chain(prefixes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hash each sequence incrementally by combining its prefix hash with its last item."""
    return mix64(prefixes * GOLDEN_GAMMA + items)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort unsigned 64-bit hashes, returning the sort indices and the sorted hashes.

    Sorting values is several times faster than `argsort`, so each index is packed into the low bits of its hash.
    Hashes that differ only in those bits are rare, and a second sort corrects their order if needed.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order.take(fixup_order), sorted_hashes.take(fixup_order)
    return order, sorted_hashes


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in ascending order and deduplicate it, returning a new ragged array."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `max_weight`. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def to_lists(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column, reinterpreting uint64 values as int64 for Spark."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Convert an Arrow list column to values and offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each row of a ragged array as a binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Interleave two arrays, taking the next value from `if_true` or `if_false` according to `mask`."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false.cast(if_true.type)]).take(indices)


def as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a column of Spark's signed 64-bit integers as unsigned."""
    return column.to_numpy().view(np.uint64)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle, splitting them into byte planes first because high-order bytes vary little."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.ravel(), 1)


def decompress_ints(compressed: bytes, dtype) -> np.ndarray:
    """Decompress the output of `compress_ints` into an array of `dtype`."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


class SortedHashIndex:
    """An index over sorted 64-bit hashes that locates a bucket by leading bits and then probes linearly."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self._keys = np.append(keys, np.uint64(2**64 - 1))
        prefix_bits = self.size.bit_length() + 1
        self._shift = 64 - prefix_bits
        self._directory = np.zeros((1 << prefix_bits) + 1, np.int32)
        np.add.at(
            self._directory[1:], (keys >> self._shift).view(np.int64), np.int32(1)
        )
        np.cumsum(self._directory, dtype=np.int32, out=self._directory)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key, or -1 if it is not found."""
        positions = self._directory.take(
            (query_keys >> self._shift).view(np.int64)
        ).astype(np.int64)
        candidates = self._keys.take(positions)
        pending = np.flatnonzero(candidates < query_keys)
        while len(pending):
            positions[pending] += 1
            candidates[pending] = self._keys.take(positions[pending])
            pending = pending[candidates[pending] < query_keys[pending]]
        return np.where(
            (candidates == query_keys) & (positions < self.size), positions, -1
        )
