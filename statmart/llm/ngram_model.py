"""Train a backoff n-gram model on a corpus and score documents with it as a weighted automaton.

The model is a distributed state table that grows with the corpus and need not fit on one machine. For scoring, a
bounded number of the most frequent states (the resident states) is broadcast to every task. Documents are
hash-partitioned into blocks of a few megabytes. Each block fetches the other states it can reach with one batched
lookup per shard of the table and is then scored, so the result matches that of the full automaton.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    SortedHashIndex,
    chain,
    from_arrow_lists,
    row_sums,
    sort_hashes,
    run_start_mask,
    to_lists,
    as_uint64,
)
from statmart.llm.backoff_automaton import (
    ROOT_STATE,
    STATE_COLUMNS,
    BackoffAutomaton,
    States,
    Tokens,
)
from statmart.llm.counting import (
    BloomFilter,
    Columns,
    RankCodec,
    find_count_threshold,
    count_keys,
)
from statmart.llm.frames import (
    attach,
    row_key,
    shuffle_partitions,
    slice_batches,
    stored,
    stored_narrow,
    unique_column_name,
)

_SCORE_SCHEMA = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_LOOKUP_RESULT_SCHEMA = {
    "count": "array<long>",
    "weight": "array<float>",
    "backoff": "array<float>",
}
_BLOCK_BYTES, _BYTES_PER_ROW = 2**21, 32
_STATES_PER_SHARD, _BLOCKS_PER_SHARD = 2**19, 4
_SCORING_PASSES = 3
_RANKED_WORDS = 2**18


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model: the automaton's ``states`` and the total and distinct training token counts.

    Each state has a ``key``, the target key of its ``failure`` arc, the ``count`` of its n-gram, the ``weight`` of
    its incoming arc and the ``backoff`` weight of its failure arc. Both weights are base-10 logarithms.
    """

    states: DataFrame
    order: int
    train_tokens: int
    vocabulary: int
    pseudo_count: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        order: int = 3,
        min_count: int = 3,
        discount: float = 0.75,
        pseudo_count: float = 0.1,
    ) -> NgramModel:
        """Fit the model on exact n-gram counts, smoothed with interpolated absolute discounting.

        Every word becomes a state, and `pseudo_count` is added to each word's count and to that of a single unknown
        word. A longer n-gram becomes a state if it occurs at least `min_count` times, regardless of corpus size.
        The probability mass of pruned n-grams, plus the `discount` subtracted from each state's count, goes to the
        failure arc, so the probabilities for any context sum to 1.
        """
        if order < 1 or not 0 < discount < 1 or pseudo_count <= 0:
            raise ValueError(
                "order must be at least 1, discount between 0 and 1, and pseudo_count positive"
            )
        unigrams_df = stored(
            count_keys(docs_df, lambda texts: Tokens.of(texts).ngram_keys(1), ["key"])
        )
        num_tokens, vocab_size = unigrams_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        smoothed = (F.col("count") + pseudo_count) / (
            num_tokens + pseudo_count * (vocab_size + 1)
        )
        level_df = unigrams_df.select(
            "key",
            F.lit(ROOT_STATE).cast("long").alias("failure"),
            "count",
            smoothed.alias("probability"),
        )

        codec = RankCodec.of(unigrams_df, _RANKED_WORDS)
        lower_order_dfs = []
        for length in range(2, order + 1):
            frequent_filter = BloomFilter.of(
                level_df.filter(F.col("count") >= min_count), "key"
            )
            ngrams_df = _count_ngrams(
                docs_df, length, frequent_filter, min_count, codec
            )
            discounted_df = ngrams_df.groupBy(F.col("context").alias("key")).agg(
                F.sum(F.col("count") - discount).alias("kept")
            )
            level_df = level_df.join(discounted_df, "key", "left").withColumn(
                "left_over", 1 - F.col("kept") / F.col("count")
            )
            level_df = stored_narrow(level_df.drop("kept"))
            lower_order_dfs.append(level_df)

            contexts_df = level_df.dropna(subset="left_over").selectExpr(
                "key AS context", "count AS total", "left_over"
            )
            backoff_df = level_df.select("key", "probability").toDF(
                "failure", "shorter"
            )
            interpolated = (F.col("count") - discount) / F.col("total") + F.col(
                "left_over"
            ) * F.col("shorter")
            level_df = ngrams_df.join(contexts_df, "context").join(
                backoff_df, "failure"
            )
            level_df = stored_narrow(
                level_df.select(
                    "key", "failure", "count", interpolated.alias("probability")
                )
            )

        states_df = level_df.withColumn("left_over", F.lit(1.0))
        for lower_order_df in lower_order_dfs:
            states_df = states_df.unionByName(lower_order_df.fillna({"left_over": 1.0}))
        weights = [F.log10(name).cast("float") for name in ("probability", "left_over")]
        states_df = states_df.select("key", "failure", "count", *weights).toDF(
            *STATE_COLUMNS
        )
        return cls(states_df, order, num_tokens, vocab_size, pseudo_count)

    def score(self, docs_df: DataFrame, resident_states: int = 2**20) -> DataFrame:
        """Add each text's base-10 log-probability under the full model (``score``) and unigrams only (``base_score``).

        Also adds ``n_tokens``, which includes the end token, and ``n_known``, the number of tokens seen in training.
        A null or empty text consists of just the end token. `resident_states` caps the number of states broadcast
        to each executor; it affects performance but never the result.
        """
        is_resident = F.col("count") >= find_count_threshold(
            self.states, resident_states
        )
        resident = States.of(self.states.filter(is_resident).toArrow().columns)
        spark = docs_df.sparkSession
        nonresident_df = self.states.filter(~is_resident)
        texts_df = docs_df.select(
            row_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text")
        ).select("doc.*", "text")
        total_bytes = (
            texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        blocks_per_pass = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _SCORING_PASSES / _BLOCK_BYTES),
        )
        num_shards = max(
            shuffle_partitions(spark),
            blocks_per_pass // _BLOCKS_PER_SHARD,
            nonresident_df.count() // _STATES_PER_SHARD,
        )
        states_broadcast = spark.sparkContext.broadcast(
            (resident, BloomFilter.of(nonresident_df, "key"))
        )
        smoothed_total = self.train_tokens + self.pseudo_count * (self.vocabulary + 1)
        scorer = _BlockScorer(
            states_broadcast, num_shards, self.order, self.pseudo_count, smoothed_total
        )

        # Score the blocks in several passes to limit how many lookup requests and responses are in shuffle files at once.
        blocks_df = texts_df.withColumn(
            "block",
            F.pmod(
                F.xxhash64("id", "text_hash"), F.lit(blocks_per_pass * _SCORING_PASSES)
            ),
        )
        pass_dfs = (
            blocks_df.filter(F.col("block") % _SCORING_PASSES == i)
            for i in range(_SCORING_PASSES)
        )
        # Shuffle the states once for all passes. Spark only uses a cache's partitioning after it is materialized.
        sharded_df = scorer.by_shard(nonresident_df).persist(StorageLevel.DISK_ONLY)
        try:
            sharded_df.count()
            scores_df = reduce(
                DataFrame.union,
                (stored(scorer.scores(pass_df, sharded_df)) for pass_df in pass_dfs),
            )
        finally:
            sharded_df.unpersist()
        states_broadcast.destroy()

        scores_col = unique_column_name(docs_df, "scores")
        scored_df = attach(
            docs_df.drop(*_SCORE_SCHEMA),
            scores_df.select(F.struct("id", "text_hash"), F.struct(*_SCORE_SCHEMA)),
            scores_col,
        )
        return scored_df.select("*", f"{scores_col}.*").drop(scores_col)


@dataclass(frozen=True)
class _BlockScorer:
    """Scores texts by ``block``. `held` broadcasts the resident states and a Bloom filter of non-resident keys."""

    held: Broadcast
    shards: int
    order: int
    pseudo_count: float
    total: float

    def by_shard(self, states: DataFrame) -> DataFrame:
        """Select each state's key and lookup columns, partitioned and sorted by ``shard``."""
        shard = F.shiftright(F.shiftrightunsigned("key", 32) * self.shards, 32).alias(
            "shard"
        )
        return (
            states.select(shard, "key", *_LOOKUP_RESULT_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )

    def scores(self, texts_df: DataFrame, nonresident_df: DataFrame) -> DataFrame:
        """Score each distinct (``id``, ``text_hash``) pair, given the non-resident states from `by_shard`."""

        def build_schema(key_ddl: str, columns: dict[str, str]) -> str:
            return ", ".join(
                [
                    key_ddl,
                    *(f"{name} {data_type}" for name, data_type in columns.items()),
                ]
            )

        blocks = texts_df.repartition("block").distinct().groupBy("block")
        requests_df = blocks.applyInArrow(
            lambda block: self._ask(block), "block long, shard long, keys array<long>"
        )
        cogrouped = requests_df.groupBy("shard").cogroup(
            nonresident_df.groupBy("shard")
        )
        responses_df = cogrouped.applyInArrow(
            _lookup_states,
            build_schema("block long, shard long", _LOOKUP_RESULT_SCHEMA),
        )
        return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            lambda block, responses: self._traverse(block, responses),
            build_schema("id long, text_hash long", _SCORE_SCHEMA),
        )

    def _wanted(self, block: pa.Table) -> tuple[list[Tokens], np.ndarray, np.ndarray]:
        """Return a block's token batches, the distinct keys to look up in ascending order, and their failure keys."""
        resident, nonresident_filter = self.held.value
        token_batches = [
            Tokens.of(batch["text"])
            for batch in slice_batches(block.to_batches(), "text")
        ]
        keys, failure_keys = [], []
        for tokens in token_batches:
            lower_order_keys = np.full(len(tokens.hashes), ROOT_STATE, np.uint64)
            for ngram_keys in tokens.ngram_keys(self.order):
                lookup_indices = np.flatnonzero(nonresident_filter.may_hold(ngram_keys))
                lookup_indices = lookup_indices[
                    resident.index.find(ngram_keys[lookup_indices]) < 0
                ]
                keys.append(ngram_keys[lookup_indices])
                failure_keys.append(lower_order_keys[lookup_indices])
                lower_order_keys = ngram_keys
        sort_order, keys = sort_hashes(np.concatenate(keys))
        unique_indices = np.flatnonzero(run_start_mask(keys))
        return (
            token_batches,
            keys.take(unique_indices),
            np.concatenate(failure_keys).take(sort_order.take(unique_indices)),
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        _, keys, _ = self._wanted(block)
        shard_ids = ((keys >> 32) * self.shards >> 32).view(np.int64)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        block_ids = np.full(len(starts), block["block"][0].as_py(), np.int64)
        return pa.table(
            {
                "block": block_ids,
                "shard": shard_ids[starts],
                "keys": to_lists(keys, np.append(starts, len(keys))),
            }
        )

    def _traverse(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block using the resident states and its lookup responses.

        Responses omit the keys: shards are key ranges, so sorting by shard aligns them with the requested keys.
        """
        token_batches, keys, failure_keys = self._wanted(block)
        responses = responses.sort_by("shard")
        columns = [
            pa.array(keys),
            pa.array(failure_keys),
            *(
                responses[name].combine_chunks().flatten()
                for name in _LOOKUP_RESULT_SCHEMA
            ),
        ]
        exists = pa.array(columns[2].to_numpy() > 0)
        fetched_states = States.of([column.filter(exists) for column in columns])
        unknown_weight = math.log10(self.pseudo_count / self.total)
        automaton = BackoffAutomaton(
            self.held.value[0], fetched_states, self.order, unknown_weight
        )

        def score_batch(tokens: Tokens) -> list[np.ndarray]:
            scores, counts = automaton.traverse(tokens)
            base_scores = row_sums(
                np.log10((counts + self.pseudo_count) / self.total),
                tokens.offsets,
                np.float64,
            )
            return [
                np.diff(tokens.offsets),
                row_sums(counts > 0, tokens.offsets),
                base_scores,
                scores,
            ]

        results = map(np.concatenate, zip(*map(score_batch, token_batches)))
        return pa.table(
            [block["id"], block["text_hash"], *results],
            ["id", "text_hash", *_SCORE_SCHEMA],
        )


def _lookup_states(questions: pa.Table, states: pa.Table) -> pa.Table:
    """Look up the state counts and weights for each list of ``keys``, returning zeros for unmatched keys."""
    keys, offsets = from_arrow_lists(questions["keys"].combine_chunks())
    sort_order, state_keys = sort_hashes(as_uint64(states["key"]))
    indices = np.append(sort_order, -1)[
        SortedHashIndex(state_keys).find(as_uint64(keys))
    ]
    columns = {
        name: to_lists(np.pad(states[name].to_numpy(), (0, 1))[indices], offsets)
        for name in _LOOKUP_RESULT_SCHEMA
    }
    return pa.table(
        {"block": questions["block"], "shard": questions["shard"], **columns}
    )


def _count_ngrams(
    docs_df: DataFrame,
    length: int,
    frequent_filter: BloomFilter,
    min_count: int,
    codec: RankCodec,
) -> DataFrame:
    """Materialize the n-grams of `length` that occur at least `min_count` times, with their prefix and suffix keys.

    An n-gram cannot be more frequent than its (n-1)-gram prefix or suffix, so it is only counted if both pass
    `frequent_filter`. Many candidates remain and their keys do not compress, so each n-gram is shuffled as word
    codes from `codec`, and its keys are recomputed from those codes during aggregation.
    """

    def compute_keys(word_codes: Columns) -> np.ndarray:
        return reduce(chain, map(codec.decode, word_codes))

    def add_prefix_and_suffix_keys(columns: Columns) -> Columns:
        keys, *word_codes = columns
        return [keys, compute_keys(word_codes[:-1]), compute_keys(word_codes[1:])]

    def extract_candidates(texts: pa.Array) -> Columns:
        tokens = Tokens.of(texts)
        *lower_order_keys, keys = tokens.ngram_keys(length)
        may_be_frequent = frequent_filter.may_hold(lower_order_keys[-1])
        candidates = np.flatnonzero(
            may_be_frequent & np.roll(may_be_frequent, 1) & (keys != ROOT_STATE)
        )
        # The last token is a boundary, so index -1 wraps around to supply the first text's leading boundary.
        word_codes = codec.encode(tokens.hashes)
        return [
            keys[candidates],
            *(word_codes[candidates - lag] for lag in reversed(range(length))),
        ]

    return stored(
        count_keys(
            docs_df,
            extract_candidates,
            ["key", "context", "failure"],
            min_count,
            rehash=compute_keys,
            finish=add_prefix_and_suffix_keys,
        )
    )
