from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmart.llm import fingerprints
from statmart.llm.fingerprints import (
    Lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.frames import evaluate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    create_documents_df,
    apply_random_edits,
    random_text,
    vocabulary,
)

WORDS = vocabulary(1, 6000)
TEXTS = [f"the {random_text(random.Random(i), WORDS, 120)} id{i}" for i in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(
        create_documents_df(spark, enumerate(TEXTS)), min_idf=2.0, max_idf=5.5
    )


def compare_fingerprints(spark, lexicon, pairs):
    return evaluate(
        spark,
        fingerprint_similarity(lexicon.fingerprint("a"), lexicon.fingerprint("b")),
        "a string, b string",
        pairs,
    )


def test_first_signature_identifies_set_of_terms_in_idf_range(spark, lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    terms_in_range = {
        term
        for term, count in doc_frequencies.items()
        if 2.0 <= math.log(len(TEXTS) / count) <= 5.5
    }
    assert lexicon.terms.size == len(terms_in_range)

    words = TEXTS[0].split()
    variants = [" ".join(words[:pos] + words[pos + 1 :]) for pos in range(len(words))]
    signatures = evaluate(
        spark,
        F.substring(lexicon.fingerprint("text"), 1, 16),
        "text string",
        zip(variants),
    )
    term_sets = [
        frozenset(terms_in_range.intersection(ascii_words(variant)))
        for variant in variants
    ]
    assert (
        1
        < len(set(term_sets))
        == len(set(signatures))
        == len(set(zip(term_sets, signatures)))
        < len(variants)
    )


def test_fingerprint_ignores_order_case_duplicates_and_terms_outside_idf_range(
    spark, lexicon
):
    rewritten = ", ".join(reversed(TEXTS[0].upper().split() * 2)) + " the typo77"
    assert compare_fingerprints(
        spark, lexicon, [(TEXTS[0], rewritten), (None, ""), ("only1", "only2")]
    ) == [1.0, 1.0, 0.0]


def test_similarity_decreases_with_more_edits(spark, lexicon):
    rng = random.Random(2)
    lightly_edited, heavily_edited = (
        [(text, apply_random_edits(rng, text, num_edits)) for text in TEXTS[:40]]
        for num_edits in (8, 90)
    )
    means = [
        sum(compare_fingerprints(spark, lexicon, pairs)) / 40
        for pairs in (lightly_edited, heavily_edited, zip(TEXTS[:40], TEXTS[40:]))
    ]
    assert 1 > means[0] > means[1] + 0.2 and means[1] > 0.2 and means[2] < 0.02


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_ROWS).withColumn("fingerprint", F.lit(1))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(row.fingerprint) for row in rows
    } == {48 * 17 - 1}
    assert len({row.fingerprint for row in rows if not (row.text or "").strip()}) == 1
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_rejects_lexicon_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "MAX_LEXICON_TERMS", 10)
    with pytest.raises(ValueError, match="lower max_idf"):
        Lexicon.fit(create_documents_df(spark, enumerate(TEXTS)))
