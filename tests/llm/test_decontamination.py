from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.llm.decontamination import decontaminate, find_contamination
from statmart.llm.suffix_automaton import SuffixAutomaton
from tests.frames import row_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    create_documents_df,
    random_text,
    vocabulary,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def occurrences_by_brute_force(sequences, tokens, window):
    return {
        (start, start + length, sequence_index)
        for sequence_index, sequence in enumerate(sequences)
        if (length := min(window, len(sequence)))
        for ngrams in [
            {
                tuple(sequence[pos : pos + length])
                for pos in range(len(sequence) - length + 1)
            }
        ]
        for start in range(len(tokens))
        if tuple(tokens[start : start + length]) in ngrams
    }


@given(
    st.lists(st.text("ab", max_size=9), max_size=5),
    st.text("aabbc", max_size=40),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(sequences, tokens, window):
    automaton = SuffixAutomaton(sequences, window)
    actual = {
        (*span, item)
        for *span, match_id in automaton.occurrences(tokens)
        for item in automaton.owners[match_id]
    }
    assert actual == occurrences_by_brute_force(sequences, tokens, window)


@pytest.mark.parametrize("automaton_bytes", [2**20, 600])
def test_hit_counts_and_item_ids_match_brute_force(spark, automaton_bytes):
    rng, words = random.Random(8), vocabulary(8, 30)
    items = [
        (i, random_text(rng, words, rng.choice([2, 9, 10, 11, 30]))) for i in range(18)
    ]
    items += [
        (3, "solo!"),
        (40, None),
        (41, "?!"),
        (None, "without any id"),
        (42, items[0][1]),
        items[1],
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(120):
        excerpt = rng.choice(items[:18])[1].split()[rng.randrange(3) :][
            : rng.randint(8, 30)
        ]
        rows.append(
            (
                i,
                f"{random_text(rng, words, 15)} é, {'; '.join(excerpt).upper()} {random_text(rng, words, i % 3)}",
            )
        )

    expected = []
    sequences = [ascii_words(text, WORD_PATTERN) for _, text in items]
    for doc_id, text in rows:
        tokens = ascii_words(text, WORD_PATTERN)
        matches = occurrences_by_brute_force(sequences, tokens, 10)
        hit_positions = {pos for start, end, _ in matches for pos in range(start, end)}
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                tuple(sorted({items[item][0] for *_, item in matches} - {None})),
            )
        )
    docs = create_documents_df(spark, rows).withColumns(
        {"spans": F.lit(1), "item_ids": F.lit("mine")}
    )
    result = find_contamination(
        docs, create_benchmark_df(spark, items), automaton_bytes=automaton_bytes
    ).collect()
    assert row_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in result
    ) == row_multiset(expected)


def test_removes_contaminated_spans_and_preserves_clean_documents(spark):
    rows = [
        (1, "Día uno: RED, green; blue! and then some more"),
        (2, "red green blue mostly"),
        (3, "cutting joins red red green blue green blue into a new match"),
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS).withColumn(
        "n_hit", F.lit("mine")
    )
    cleaned = decontaminate(
        docs, create_benchmark_df(spark, [(1, "red green blue black")]), window=3
    )
    assert row_multiset(cleaned) == row_multiset(
        (*row, "mine")
        for row in [(1, "Día uno: ! and then some more"), *EDGE_CASE_ROWS]
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert row_multiset(
        decontaminate(
            create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
        )
    ) == row_multiset(EDGE_CASE_ROWS)
