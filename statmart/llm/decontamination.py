"""Detects and removes benchmark contamination in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Benchmark items are compiled into a generalized suffix automaton that is sent to every task, so documents are scanned
without a shuffle. A match must be at least `window` words long, or cover an entire item shorter than that.

Each automaton is built from a bounded amount of text. Larger benchmarks are sharded across several automata, with
one pass over the corpus per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    GOLDEN_GAMMA,
    from_arrow_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from statmart.llm.frames import with_batch_columns, stored
from statmart.llm.suffix_automaton import SuffixAutomaton
from statmart.llm.words import ALPHANUMERIC, TokenizedTexts

_PREFILTER_BITS = 22
_ITEM_BUCKETS = 2**16


@dataclass(frozen=True)
class _Matcher:
    """A suffix automaton with a prefilter that skips text segments that cannot contain a match.

    The prefilter (`sieve`) flags the hash of every word bigram in an item and of the first word of each short item.
    """

    automaton: SuffixAutomaton
    item_ids: list
    sieve: np.ndarray
    window: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Matcher:
        words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERIC)
        hashes = words.hashes()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(_hash_bigrams(hashes))] = True
        prefilter[
            _prefilter_slots(
                hashes[words.offsets[:-1][(words.counts > 0) & (words.counts < window)]]
            )
        ] = True
        sequences = [
            item_hashes.tolist()
            for item_hashes in np.split(hashes, words.offsets[1:-1])
        ]
        return cls(
            SuffixAutomaton(sequences, window),
            items["item_id"].to_pylist(),
            prefilter,
            window,
        )

    def scan(self, words: TokenizedTexts) -> tuple[np.ndarray, list[set]]:
        """Return a mask of the words inside a match, and the set of matched item ids for each text."""
        hashes = words.hashes()
        continues_segment = np.zeros(len(hashes) + 1, bool)
        continues_segment[1:-1] = self.sieve.take(
            _prefilter_slots(_hash_bigrams(hashes))
        )
        continues_segment[words.offsets] = False
        bounds = np.flatnonzero(~continues_segment)
        is_candidate = np.diff(bounds) >= self.window
        is_candidate[
            np.searchsorted(
                bounds,
                np.flatnonzero(self.sieve.take(_prefilter_slots(hashes))),
                side="right",
            )
            - 1
        ] = True
        segment_starts = bounds[:-1][is_candidate]
        segment_ends = bounds[1:][is_candidate]
        text_indices = np.searchsorted(words.offsets, segment_starts, side="right") - 1

        is_hit = np.zeros(len(hashes), bool)
        matched_windows = [set() for _ in words.counts]
        for text_index, segment_start, segment_end in zip(
            text_indices.tolist(), segment_starts.tolist(), segment_ends.tolist()
        ):
            for start, end, window_id in self.automaton.occurrences(
                hashes[segment_start:segment_end].tolist()
            ):
                is_hit[segment_start + start : segment_start + end] = True
                matched_windows[text_index].add(window_id)
        owners = self.automaton.owners
        return is_hit, [
            {
                self.item_ids[item]
                for window_id in window_ids
                for item in owners[window_id]
            }
            for window_ids in matched_windows
        ]


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * GOLDEN_GAMMA + hashes[1:]


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    ``n_words`` is the word count and ``n_hit`` the number of words inside a match. ``item_ids`` lists the distinct
    matched items in ascending order, and ``spans`` the ``start`` and ``end`` UTF-8 byte offsets of each run of matched
    words. Null texts have no words. Items without words never match; items with a null id match but are not listed.
    `automaton_bytes` is the approximate size of each benchmark shard; it affects performance but never the result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, n_hit long, item_ids array<{id_type}>, spans array<struct<start:long,end:long>>"

    def apply_matcher(
        df: DataFrame, matcher: _Matcher, merge_previous: bool
    ) -> DataFrame:
        return with_batch_columns(
            df, lambda batch: _match_batch(batch, matcher, merge_previous), schema
        )

    for shard_index, items in enumerate(_shard_benchmark(benchmark, automaton_bytes)):
        docs = apply_matcher(
            stored(docs) if shard_index else docs,
            _Matcher.of(items, window),
            merge_previous=shard_index > 0,
        )
    return docs


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items as one or more tables, packing hash buckets into shards by byte size."""
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_ITEM_BUCKETS))
    items_df = (
        benchmark.filter("text <> ''")
        .select("item_id", "text", bucket.alias("bucket"))
        .distinct()
    )
    bucket_sizes_df = items_df.groupBy("bucket").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    bytes_before = F.sum("size").over(Window.orderBy("bucket")) - F.col("size")
    shards = bucket_sizes_df.withColumn(
        "shard", F.floor(bytes_before / shard_bytes)
    ).groupBy("shard")
    for _, min_bucket, max_bucket in sorted(
        shards.agg(F.min("bucket"), F.max("bucket")).collect()
    ) or [(0, 0, 0)]:
        yield items_df.filter(F.col("bucket").between(min_bucket, max_bucket)).toArrow()


def _match_batch(
    batch: pa.RecordBatch, matcher: _Matcher, merge_previous: bool
) -> list:
    """Compute the match columns for a batch, merging in the results of earlier shards if `merge_previous` is set."""
    words = TokenizedTexts.of(batch["text"], ALPHANUMERIC)
    is_hit, item_ids = matcher.scan(words)
    if merge_previous:
        spans, offsets = from_arrow_lists(batch["spans"])
        text_starts = words.text_starts[offsets_to_row_indices(offsets)]
        prev_starts, prev_ends = (
            np.searchsorted(words.starts, text_starts + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        is_hit[concat_ranges(prev_starts, prev_ends - prev_starts)] = True
        item_ids = [
            ids.union(prev_ids)
            for ids, prev_ids in zip(item_ids, batch["item_ids"].to_pylist())
        ]

    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[:-1] & is_hit[1:]
    continues_span[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~continues_span[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_span[1:])
    offsets = lengths_to_offsets(np.diff(np.searchsorted(first_words, words.offsets)))
    text_starts = words.text_starts[offsets_to_row_indices(offsets)]
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words] - text_starts, words.ends[last_words] - text_starts],
        ["start", "end"],
    )
    sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
    return [
        words.counts,
        row_sums(is_hit, words.offsets),
        sorted_item_ids,
        to_lists(spans, offsets),
    ]


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """Remove every benchmark match from ``text`` and return the input columns. Clean documents are unchanged.

    A document is dropped if its fraction of matched words exceeds `max_coverage`, or if removing the matches joins
    the remaining words into a new match. The result therefore contains no benchmark windows.
    """

    def remove_spans(batch: pa.RecordBatch) -> list:
        texts = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            bounds = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
                )
            )
        return [pa.array(texts, pa.binary()).view(pa.string())]

    passthrough_cols = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    scanned_df = stored(
        find_contamination(
            docs.select(passthrough_cols.alias("others"), "text"), benchmark, window
        )
    )
    repairable_df = scanned_df.filter(
        (F.col("n_hit") > 0) & (F.col("n_hit") <= max_coverage * F.col("n_words"))
    )
    repaired_df = stored(
        with_batch_columns(
            repairable_df.select("others", "text", "spans"),
            remove_spans,
            "text string",
            drop=["spans"],
        )
    )
    clean_df = scanned_df.unionByName(
        find_contamination(repaired_df, benchmark, window)
    ).filter("n_hit = 0")
    return clean_df.select("others.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )
