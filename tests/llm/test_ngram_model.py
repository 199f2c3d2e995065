from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmart.llm import counting, ngram_model
from statmart.llm.ngram_model import NgramModel
from statmart.llm.queries import ngram_scores
from tests.frames import row_multiset, explain_plan
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_words, create_documents_df

END_TOKEN = " end"


class ReferenceNgramModel:
    """Recursive, dictionary-based reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, order, min_count):
        self.order = order
        counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.ngrams(text)
            for n in range(1, len(ngram) + 1)
        )
        self.counts = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) == 1 or count >= min_count
        }
        unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
        self.kept = Counter()
        for ngram, count in self.counts.items():
            self.kept[ngram[:-1]] += count - 0.75

    def ngrams(self, text):
        tokens = [END_TOKEN, *ascii_words(text), END_TOKEN]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts.get(ngram, 0) + 0.1) / self.total
        context_count = self.counts.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not context_count:
            return lower_order_prob
        return (
            max(self.counts.get(ngram, 0) - 0.75, 0) / context_count
            + (1 - self.kept[ngram[:-1]] / context_count) * lower_order_prob
        )

    def report(self, text):
        ngrams = self.ngrams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, self.order)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            base_score,
            score,
        )


def random_phrases(seed, count):
    rng = random.Random(seed)
    fragments = [
        "a b c",
        "A b d",
        "b c a e",
        "e",
        "c c",
        "d a",
        *(f"r{number}" for number in range(seed, seed + 4)),
    ]
    return [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceNgramModel(random_phrases(0, 60), order=3, min_count=3)
    words = [*(ngram[0] for ngram in model.counts if len(ngram) == 1), "unknown"]
    for context in [(END_TOKEN,), (END_TOKEN, "a"), ("a", "b"), ("e", "unknown")]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_count", "resident_states"), [(1, 1, 0), (3, 3, 25), (4, 1, 10**6)]
)
def test_scores_match_reference_model(spark, order, min_count, resident_states):
    training_texts = [*random_phrases(0, 60), None]
    model = NgramModel.fit(
        create_documents_df(spark, enumerate(training_texts)), order, min_count
    )
    rows = [*enumerate(random_phrases(2, 40)), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"states": F.lit("mine"), "score": F.lit("replaced")}
    )
    scored_rows = model.score(docs_df, resident_states).collect()
    reference_model = ReferenceNgramModel(training_texts, order, min_count)
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.states == "mine" and row[-4:] == pytest.approx(
            reference_model.report(row.text), rel=1e-6
        )


def test_phrase_seen_three_times_is_not_pruned_in_large_corpus(spark):
    filler_df = spark.range(3100, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    model = NgramModel.fit(
        filler_df.union(create_documents_df(spark, enumerate(["one rare phrase"] * 3)))
    )
    assert model.train_tokens > 30_000_000
    # Three unigrams, plus four bigrams and three trigrams including those with boundary tokens.
    assert model.states.filter("count = 3").count() == 10


def test_model_is_independent_of_ranked_word_limit(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, [*enumerate(random_phrases(0, 60)), *EDGE_CASE_ROWS * 3]
    )
    expected = row_multiset(NgramModel.fit(docs_df).states)
    for ranked_word_limit in (0, 4):
        monkeypatch.setattr(ngram_model, "_RANKED_WORDS", ranked_word_limit)
        assert row_multiset(NgramModel.fit(docs_df).states) == expected


def test_ngrams_of_frequent_words_serialise_smaller_than_64_bit_hashes(
    spark, monkeypatch
):
    rng = random.Random(0)
    mapped_dfs = []
    original_map_batches = counting.map_batches
    words = [f"w{rng.randrange(2000)}" for _ in range(100_000)]
    monkeypatch.setattr(
        counting,
        "map_batches",
        lambda *args: mapped_dfs.append(original_map_batches(*args)) or mapped_dfs[-1],
    )
    NgramModel.fit(create_documents_df(spark, [(1, " ".join(words))]), order=2)
    _, *bigram_dfs = (df for df in mapped_dfs if "columns" in df.columns)
    payload_bytes = sum(
        len(column)
        for df in bigram_dfs
        for row in df.collect()
        for column in row.columns
    )
    assert 0 < payload_bytes < 8 * len(set(zip(words, words[1:])))


def test_backoff_weights_and_contexts_share_one_join_per_order(spark, monkeypatch):
    plans = []
    original_stored_narrow = ngram_model.stored_narrow
    monkeypatch.setattr(
        ngram_model,
        "stored_narrow",
        lambda df: plans.append(explain_plan(df)) or original_stored_narrow(df),
    )
    model = NgramModel.fit(
        create_documents_df(spark, enumerate(random_phrases(0, 60))), order=2
    )
    # The other two joins look up each bigram's context and last word.
    assert (
        len(
            re.findall(
                r"^\(\d+\) \w+Join",
                "".join([*plans, explain_plan(model.states)]),
                re.MULTILINE,
            )
        )
        == 3
    )


def test_scoring_does_not_explode_states_and_materialises_only_scores(
    spark, monkeypatch
):
    docs_df = create_documents_df(spark, enumerate(random_phrases(0, 200)))
    model = NgramModel.fit(docs_df, order=2)
    expected = row_multiset(model.score(docs_df))
    stored_calls = []
    original_stored = ngram_model.stored
    monkeypatch.setattr(
        ngram_model,
        "stored",
        lambda df: stored_calls.append((df.dtypes, explain_plan(df)))
        or original_stored(df),
    )
    monkeypatch.setattr(ngram_model, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(ngram_model, "_STATES_PER_SHARD", 2)
    assert row_multiset(model.score(docs_df, resident_states=0)) == expected
    assert len(stored_calls) > 1
    for dtypes, plan in stored_calls:
        assert {data_type for _, data_type in dtypes} == {"bigint", "double"}
        assert not re.search(r"\bGenerate\b", plan)


def test_scoring_shuffles_lookup_keys_but_not_states(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, [*enumerate(random_phrases(0, 60)), *EDGE_CASE_ROWS]
    )
    model = NgramModel.fit(docs_df, order=2)
    plans = []
    original_stored = ngram_model.stored
    cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(
        ngram_model,
        "stored",
        lambda df: plans.append(explain_plan(df)) or original_stored(df),
    )
    model.score(docs_df, resident_states=0)
    shuffles = [
        re.findall(r"Input (.*)\nArguments: hashpartitioning\(shard.*ENSURE_REQ", plan)
        for plan in plans
    ]
    assert plans and all(
        len(inputs) == 1 and "keys" in inputs[0] for inputs in shuffles
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached_rdd_count


def test_fit_and_score_handle_empty_input(spark):
    model = NgramModel.fit(create_documents_df(spark, []), order=2)
    assert model.score(create_documents_df(spark, [(1, "all unknown")])).first()[
        -4:
    ] == (3, 0, 0.0, 0.0)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    score, base_score = (
        ngram_scores(spark, sample)
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert base_score < score < 0
