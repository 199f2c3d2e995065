from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.llm import counting
from statmart.llm.arrays import (
    SortedHashIndex,
    compress_ints,
    sort_hashes,
    decompress_ints,
    weighted_slices,
)
from statmart.llm.components import connected_components
from statmart.llm.counting import (
    BloomFilter,
    RankCodec,
    find_count_threshold,
    count_keys,
    count_hash_buckets,
)
from statmart.llm.frames import with_batch_columns
from statmart.llm.words import NON_SPACE, TokenizedTexts
from tests.frames import row_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    create_documents_df,
    smallest_reachable,
)

HASHES = st.lists(st.integers(0, 2**64 - 1))


@given(st.lists(st.none() | st.text("aAb é\n\x00", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE
    )
    expected = [word for text in texts for word in ascii_words(text)]
    assert tokenized.counts.tolist() == [len(ascii_words(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes())))
        == len(set(expected))
        == len(set(tokenized.hashes()))
    )


@given(HASHES, HASHES)
def test_sorted_hash_index_finds_only_indexed_keys(keys, other_keys):
    keys = sorted(set(keys))
    positions = SortedHashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]


@given(HASHES)
def test_int_compression_round_trips(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


@given(HASHES, st.lists(st.integers(0, 40)))
def test_sort_hashes_orders_values_differing_only_in_low_bits(values, small_values):
    hashes = np.array(values + small_values, np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(values + small_values)


def test_weighted_slices_isolates_oversized_row():
    assert list(weighted_slices(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_key_counts_are_exact_across_buffers_and_tasks(spark, monkeypatch):
    def hash_words(texts):
        return TokenizedTexts.of(texts, NON_SPACE).hashes()

    monkeypatch.setattr(counting, "_BUFFERED_KEYS", 50)
    rows = EDGE_CASE_ROWS * 8
    expected = Counter(
        hash_words(pa.array([text for _, text in rows])).view(np.int64).tolist()
    )
    counts = count_keys(
        create_documents_df(spark, rows),
        lambda texts: [hash_words(texts)],
        ["key"],
        min_count=9,
    )
    assert dict(counts.collect()) == {
        key: count for key, count in expected.items() if count >= 9
    }
    expected_bucket_counts = np.bincount(np.array(list(expected.elements())) & 255)
    assert (
        count_hash_buckets(create_documents_df(spark, rows), hash_words, 8).tolist()
        == expected_bucket_counts.tolist()
    )


def test_map_output_row_count_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    def hash_words(texts):
        return TokenizedTexts.of(texts, NON_SPACE).hashes()

    map_outputs = []
    original_map = counting.map_batches
    monkeypatch.setattr(
        counting,
        "map_batches",
        lambda *args: map_outputs.append(original_map(*args)) or map_outputs[-1],
    )
    texts = [" ".join(f"w{i}" for i in range(start, 6000)) for start in (0, 1000, 2000)]
    expected = Counter(hash_words(pa.array(texts)).view(np.int64).tolist())
    map_row_counts = []
    for partitions in (100, 40_000):
        monkeypatch.setattr(
            counting,
            "shuffle_partitions",
            lambda _, num_partitions=partitions: num_partitions,
        )
        map_outputs.clear()
        counts = count_keys(
            create_documents_df(spark, enumerate(texts)),
            lambda batch: [hash_words(batch)],
            ["key"],
            min_count=2,
        )
        assert row_multiset(counts) == row_multiset(
            (key, count) for key, count in expected.items() if count >= 2
        )
        map_row_counts.append(map_outputs[0].count())
    assert map_row_counts[0] == map_row_counts[1]


def test_count_threshold_does_not_split_ties(spark):
    counts = create_df(spark, "count long", [(9,), (5,), (5,), (1,)])
    assert [find_count_threshold(counts, capacity) for capacity in (0, 2, 3, 4)] == [
        10,
        6,
        2,
        0,
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(70, 5), (-1, 9), (80, 1), (90, 4), (99, 1)], [1, 0, 80, 2, 99]),
        ([(70, 5), (-1, 9), (1, 1)], [70, 0, 1]),
        ([(70, 5), (0, 1)], [70, 0]),
        ([], []),
    ],
)
def test_rank_codec_encodes_frequent_keys_without_collisions(spark, counts, expected):
    codec = RankCodec.of(create_df(spark, "key long, count long", counts), capacity=4)
    keys = np.array([key for key, _ in counts], np.int64).view(np.uint64)
    assert codec.encode(keys).tolist() == expected
    assert codec.decode(codec.encode(keys)).tolist() == keys.tolist()


def test_bloom_filter_accepts_members_and_rejects_non_members(spark):
    hashes = spark.range(4000).select("id", F.xxhash64("id").alias("key"))
    matches = BloomFilter.of(hashes.where("id < 2000"), "key").may_hold(
        hashes.toPandas().key.to_numpy().view(np.uint64)
    )
    assert matches[:2000].all() and not matches[2000:].any()


def test_with_batch_columns_replaces_same_name_column_and_preserves_others(spark):
    df = spark.sql(
        "SELECT 'abc' AS text, 'old' AS SIZE, map(1, array(2)) AS `odd.name`"
    )
    result = with_batch_columns(
        df,
        lambda batch: [[len(text) for text in batch["text"].to_pylist()]],
        "size long",
    )
    assert result.first().asDict() == {"text": "abc", "odd.name": {1: [2]}, "size": 3}


def test_connected_components_handles_path_star_and_isolated_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (600, 601),
        (601, 600),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(create_df(spark, "a long, b long", edges))
    assert row_multiset(actual) == row_multiset(
        (node, root) for node, root in roots.items() if node != root
    )
