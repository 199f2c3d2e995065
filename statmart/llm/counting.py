"""Exact corpus-wide counts of 64-bit keys, and summaries of them that are small enough to broadcast."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    SortedHashIndex,
    lengths_to_offsets,
    compress_ints,
    sort_hashes,
    run_start_mask,
    decompress_ints,
    as_uint64,
)
from statmart.llm.frames import map_batches, shuffle_partitions, slice_batches

_BUFFERED_KEYS = 2**20
# Approximate cap on blocks per buffer, so each block is large enough to amortize its row and compression overhead.
_FAN_OUT = 2**9
_COUNTERS_PER_STRIPE = 2**15
_BLOOM_ADDRESS_BITS = 26

Columns = Sequence[np.ndarray]


def count_keys(
    docs: DataFrame,
    extract: Callable[[pa.Array], Columns],
    column_names: Sequence[str],
    min_count: int = 1,
    rehash: Callable[[Columns], np.ndarray] | None = None,
    finish: Callable[[Columns], Columns] = list,
) -> DataFrame:
    """Count the keys that `extract` finds in the texts, and return those occurring at least `min_count` times.

    `extract` returns one uint64 column per entry in `column_names`: a hash, then any values determined by the hash.
    The result has these columns plus ``count``. Tasks pre-aggregate their keys and shuffle them as compressed arrays,
    one per hash range, so hot keys do not skew the reducers. If `rehash` is given, it recomputes the hash from the
    other columns and only those are shuffled. With `finish`, `extract` may follow the hash with intermediate columns
    that are cheaper to shuffle; `finish` converts them to the output columns, for the returned keys only.

    The number of hash ranges scales with the session's shuffle partitions. If it exceeds the per-task fan-out, keys
    are aggregated in multiple stages, starting with wider ranges.
    """

    def serialize_shards(tables: Iterable[Columns], num_shards: int) -> Iterator[list]:
        shard_starts = np.arange(num_shards, dtype=np.uint64) * (2**64 // num_shards)
        for table in map(_merge_counts, _buffer_tables(tables)):
            bounds = np.append(np.searchsorted(table[0], shard_starts), len(table[0]))
            nonempty = np.flatnonzero(np.diff(bounds))
            columns = table[1:] if rehash else table
            yield [
                nonempty,
                [
                    [
                        compress_ints(column[bounds[i] : bounds[i + 1]])
                        for column in columns
                    ]
                    for i in nonempty
                ],
            ]

    def deserialize_block(block: pa.ListScalar) -> Columns:
        columns = [decompress_ints(column, np.uint64) for column in block.as_py()]
        return [rehash(columns[:-1]), *columns] if rehash else columns

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Columns]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["columns"])
        )
        return (
            (deserialize_block(block) for _, block in group)
            for _, group in groupby(rows, key=lambda row: row[0])
        )

    def count_partition(
        num_shards: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        return serialize_shards(
            (
                _count_by_key(extract(batch["text"]))
                for batch in slice_batches(batches, "text")
            ),
            num_shards,
        )

    def split_shards(
        num_shards: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for tables in read_shards(batches):
            yield from serialize_shards(tables, num_shards)

    def reduce_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for tables in read_shards(batches):
            merged = []
            for buffer in _buffer_tables(tables):
                merged = [_merge_counts(merged + buffer)]
            frequent_rows = np.flatnonzero(merged[0][-1] >= min_count)
            *columns, counts = (column.take(frequent_rows) for column in merged[0])
            yield [*finish(columns), counts]

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        return df.repartition("shard").sortWithinPartitions("shard")

    target_shards = 8 * shuffle_partitions(docs.sparkSession)
    block_schema = "shard int, columns array<binary>"
    current_shards = min(target_shards, _FAN_OUT)
    blocks_df = map_batches(
        docs.select("text"),
        functools.partial(count_partition, current_shards),
        block_schema,
    )
    while current_shards < target_shards:
        current_shards = min(target_shards, current_shards * _FAN_OUT)
        blocks_df = map_batches(
            repartition_by_shard(blocks_df),
            functools.partial(split_shards, current_shards),
            block_schema,
        )
    return map_batches(
        repartition_by_shard(blocks_df),
        reduce_shards,
        ", ".join(f"{name} long" for name in [*column_names, "count"]),
    )


def _buffer_tables(tables: Iterable[Columns]) -> Iterator[list[Columns]]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table[0])
        if num_rows >= _BUFFERED_KEYS:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer


def _count_by_key(columns: Columns) -> Columns:
    """Group by the first column and append a count column. The result is sorted by key."""
    order, keys = sort_hashes(columns[0])
    group_starts = np.flatnonzero(run_start_mask(keys))
    first_rows = order.take(group_starts)
    counts = np.diff(group_starts, append=len(keys)).view(np.uint64)
    return [
        keys.take(group_starts),
        *(column.take(first_rows) for column in columns[1:]),
        counts,
    ]


def _merge_counts(tables: Sequence[Columns]) -> Columns:
    """Sum partial counts (last column) by key (first column). The result is sorted by key."""
    keys, *value_columns, counts = (np.concatenate(parts) for parts in zip(*tables))
    order, keys = sort_hashes(keys)
    group_starts = np.flatnonzero(run_start_mask(keys))
    first_rows = order.take(group_starts)
    prefix_sums = lengths_to_offsets(counts.take(order))
    sums = np.diff(prefix_sums.take(group_starts), append=prefix_sums[-1]).view(
        np.uint64
    )
    return [
        keys.take(group_starts),
        *(column.take(first_rows) for column in value_columns),
        sums,
    ]


def count_hash_buckets(
    docs: DataFrame, extract: Callable[[pa.Array], np.ndarray], bits: int
) -> np.ndarray:
    """Count the hashes that `extract` finds in the texts, bucketed by their lowest `bits` bits.

    The table has a fixed size and is summed per stripe on the executors. Counts saturate at 2**32 - 1.
    """
    stripe_width = min(_COUNTERS_PER_STRIPE, 1 << bits)
    schema = "stripe int, counters binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        table = np.zeros(1 << bits, np.uint32)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                table,
                (extract(batch["text"]) & (len(table) - 1)).view(np.int64),
                np.uint32(1),
            )
        stripes = table.reshape(-1, stripe_width)
        nonempty = np.flatnonzero(stripes.any(axis=1))
        yield [nonempty, [compress_ints(stripes[stripe]) for stripe in nonempty]]

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["stripe"].to_pylist(), batch["counters"])
        )
        for stripe, group in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(stripe_width, np.uint64)
            for _, block in group:
                total += decompress_ints(block.as_py(), np.uint32)
            yield [
                [stripe],
                [compress_ints(np.minimum(total, 2**32 - 1).astype(np.uint32))],
            ]

    partial_df = map_batches(docs.select("text"), count_partition, schema)
    totals_df = map_batches(
        partial_df.repartition("stripe").sortWithinPartitions("stripe"),
        sum_stripes,
        schema,
    )
    counts = np.zeros(((1 << bits) // stripe_width, stripe_width), np.uint32)
    for stripe, counters in totals_df.collect():
        counts[stripe] = decompress_ints(counters, np.uint32)
    return counts.ravel()


def find_count_threshold(counts_df: DataFrame, capacity: int) -> int:
    """Return the lowest threshold such that at most `capacity` rows have ``count >= threshold``.

    The histogram collected to the driver has fewer than ``sqrt(2 * n)`` rows, where ``n`` is the sum of the counts.
    """
    num_rows = 0
    for count, frequency in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        num_rows += frequency
        if num_rows > capacity:
            return count + 1
    return 0


@dataclass(frozen=True)
class RankCodec:
    """Encodes 64-bit hashes for better compression: hashes in `listed` map to their rank, and others to themselves."""

    listed: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, capacity: int) -> RankCodec:
        """Build a codec for the ``key`` column from up to `capacity` keys with the highest ``count``."""
        # Keep ranks below the smallest key so that a rank never collides with a key.
        max_ranks = (
            counts_df.filter("key >= 0")
            .agg(F.least(F.min("key"), F.lit(capacity)))
            .first()[0]
        )
        frequent_table = (
            counts_df.filter(
                F.col("count") >= find_count_threshold(counts_df, max_ranks)
            )
            .select("key", "count")
            .toArrow()
        )
        return cls(
            as_uint64(
                frequent_table.sort_by([("count", "descending"), ("key", "ascending")])[
                    "key"
                ]
            )
        )

    @functools.cached_property
    def _index(self) -> tuple[np.ndarray, SortedHashIndex]:
        ranks, sorted_hashes = sort_hashes(self.listed)
        return np.append(ranks, 0).view(np.uint64), SortedHashIndex(sorted_hashes)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash in `listed` with its rank, leaving the others unchanged."""
        ranks, index = self._index
        positions = index.find(hashes)
        return np.where(positions < 0, hashes, ranks.take(positions))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Restore the original hashes from the output of `encode`."""
        hashes = codes.copy()
        rank_positions = np.flatnonzero(codes < len(self.listed))
        hashes[rank_positions] = self.listed.take(
            codes.take(rank_positions).view(np.int64)
        )
        return hashes


@dataclass(frozen=True)
class BloomFilter:
    """An 8 MB Bloom filter of 64-bit hashes. It has no false negatives; the false positive rate grows as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a hash column, aggregating on the executors."""
        shifted_hashes = [
            F.shiftrightunsigned(column, shift) for shift in (0, _BLOOM_ADDRESS_BITS)
        ]
        addresses = F.array(
            *(
                shifted.bitwiseAND((1 << _BLOOM_ADDRESS_BITS) - 1)
                for shifted in shifted_hashes
            )
        )
        nonzero_words = (
            df.select(F.explode(addresses).alias("address"))
            .groupBy(F.shiftright("address", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(address % 64))) AS bits"))
            .toArrow()
        )
        words = np.zeros(1 << (_BLOOM_ADDRESS_BITS - 6), np.uint64)
        words[nonzero_words["word"].to_numpy()] = as_uint64(nonzero_words["bits"])
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for hashes that are definitely not in the filter."""
        maybe_present = np.ones(len(hashes), np.uint64)
        for shift in (0, _BLOOM_ADDRESS_BITS):
            address = (hashes >> shift) & ((1 << _BLOOM_ADDRESS_BITS) - 1)
            maybe_present &= self.words.take((address >> 6).view(np.int64)) >> (
                address & 63
            )
        return maybe_present.astype(bool)
