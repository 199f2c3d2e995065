from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.llm.frames import read_table
from statmart.llm.language import KneserNey, LanguageIdentifier
from statmart.llm.queries import language_predictions
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    vocabulary,
)

# Synthetic languages; the first two use the same letters in a different order.
LANGUAGES = {
    "aa": vocabulary(1, 300, "ba de ki lo mu"),
    "bb": vocabulary(2, 300, "ab ed ik ol um"),
    "cc": vocabulary(3, 300, "жа ле ни ко ту"),
}


def create_labelled_df(spark, seed, rows_per_language):
    rng = random.Random(seed)
    rows = [
        (lang, random_text(rng, words, rng.randint(3, 80)))
        for lang, words in LANGUAGES.items()
        for _ in range(rows_per_language)
    ]
    return create_df(spark, "lang string, text string", rows).coalesce(2)


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases_df = create_df(
        spark,
        "lang string, text string",
        [(None, "unlabelled"), ("aa", None), ("dd", "12 34")],
    )
    return LanguageIdentifier.fit(
        create_labelled_df(spark, 0, 150).union(edge_cases_df)
    )


def reference_kneser_ney(counts, ngram):
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference():
    counts = [
        Counter(zip(text, text[1:], text[2:]))
        for text in (b"abracadabra barbara", b"banana cabana")
    ]
    ngrams = sorted({*counts[0], *counts[1]})
    count_matrix = np.array(
        [[language_counts[ngram] for language_counts in counts] for ngram in ngrams],
        float,
    )
    query_ngrams = [(a, b, c) for a in b"abx" for b in b"abnr" for c in b"abnz"]
    actual = KneserNey.estimate(
        np.array(ngrams, np.uint32), count_matrix
    ).probabilities(np.array(query_ngrams, np.uint32))
    expected = [
        [reference_kneser_ney(language_counts, ngram) for language_counts in counts]
        for ngram in query_ngrams
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_unseen_texts_are_classified_correctly_and_not_rejected(spark, identifier):
    rows = identifier.identify(
        create_labelled_df(spark, 1, 60).withColumn("text", F.upper("text"))
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.rejected
        for row in rows
    )


def test_unknown_language_is_rejected(spark, identifier):
    texts = [
        "the quick brown fox jumps over the lazy dog " * 3,
        "中文的句子没有学过" * 5,
    ]
    rows = identifier.identify(create_documents_df(spark, enumerate(texts))).collect()
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 ?! \u0301 😀")]
    ).withColumn("score", F.lit("mine"))
    rows = identifier.identify(docs_df).collect()
    undetermined = {
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0.0, True) for doc_id in (1, 9000, 9001, 9002)}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_pruned_model_keeps_frequent_ngrams_of_every_language(spark):
    pruned_identifier = LanguageIdentifier.fit(
        create_labelled_df(spark, 0, 40), max_weights=900
    )
    assert pruned_identifier.models.discounted[-1].index.size <= 300
    assert all(
        row.lang_pred == row.lang
        for row in pruned_identifier.identify(
            create_labelled_df(spark, 1, 20)
        ).collect()
    )


def test_pruned_ngrams_still_count_in_totals_and_lower_orders(spark):
    text = "abab " * 50 + "abaz"
    models = LanguageIdentifier.fit(
        create_df(spark, "lang string, text string", [("aa", text)]), max_weights=5
    ).models
    padded = f"\x02\x02\x02{text} ".encode()
    counts = Counter(zip(padded, padded[1:], padded[2:], padded[3:]))
    continuation_counts = Counter(ngram[1:] for ngram in counts)
    query_ngrams = [(*b"aba", last_char) for last_char in b"bza "]
    # The context "aba" is followed by "b" 50 times (retained) and by "z" once (pruned).
    expected = [
        1.75 / 51 * reference_kneser_ney(continuation_counts, ngram[1:])
        for ngram in query_ngrams
    ]
    expected[0] += 49.25 / 51
    assert models.discounted[-1].index.size == 5
    np.testing.assert_allclose(
        models.probabilities(np.array(query_ngrams, np.uint32))[:, 0],
        expected,
        rtol=1e-5,
    )


def test_empty_model_does_not_reject_texts_with_letters(spark):
    empty_identifier = LanguageIdentifier.fit(
        create_df(spark, "lang string, text string", [])
    )
    (row,) = empty_identifier.identify(
        create_documents_df(spark, [(1, "words")])
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, False)
    assert empty_identifier.identify(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    predictions = (
        language_predictions(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and held_out.rejected.mean() < 0.03
