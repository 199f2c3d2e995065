from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.llm.arrays import lengths_to_offsets
from statmart.llm.jaccard import drop_near_duplicates, jaccard_join
from statmart.llm.set_relations import Tile, prefix_lengths, probe_posting_lists
from tests.frames import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    create_documents_df,
    apply_random_edits,
    random_text,
    smallest_reachable,
    vocabulary,
)

SETS = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6)


def shingles(text, width):
    words = ascii_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def make_tile(sets):
    tokens = np.array([token for members in sets for token in members])
    ids = np.arange(len(sets))
    return Tile.from_fields(
        Tile.of(
            ids, ids, tokens, lengths_to_offsets([len(members) for members in sets])
        ).to_fields()
    )


def make_mixed_corpus():
    """Build rows with small clusters, one large near-duplicate cluster, an edit chain, a shared passage and short texts."""
    rng, words = random.Random(6), vocabulary(6, 400)
    originals = [
        random_text(rng, words, rng.choice([8, 30, 90, 300])) for _ in range(25)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(4)
    ]
    cluster_text, chain_text, passage = (random_text(rng, words, 110) for _ in range(3))
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(4)) for _ in range(120)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [
        f"{passage} {random_text(rng, words, rng.randrange(40))}".upper()
        for _ in range(40)
    ]
    texts += [random_text(rng, words[:3], rng.randint(1, 6)) for _ in range(40)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def similar_pairs_by_brute_force(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    return sets, [
        pair
        for pair in combinations(sets, 2)
        if is_similar(sets[pair[0]], sets[pair[1]], threshold)
    ]


@given(SETS, SETS)
def test_tile_overlaps_match_set_intersection_sizes(left_sets, right_sets):
    left_tile = make_tile(left_sets)
    assert left_tile.overlaps(make_tile(right_sets)).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
    assert left_tile.overlaps(left_tile).tolist() == [
        [len(a & b) for b in left_sets] for a in left_sets
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(threshold):
    rng = random.Random(7)
    originals = [
        set(rng.sample(range(3000), rng.choice([1, 3, 15, 17, 64, 200])))
        for _ in range(30)
    ]
    sets = [
        {token for token in original if rng.random() > noise} or original
        for original in originals
        for noise in (0, 0, 0.03, 0.1, 0.2, 0.6)
    ]
    postings = [
        (token, set_id, len(members), position)
        for set_id, members in enumerate(sets)
        for position, token in enumerate(
            sorted(members)[: prefix_lengths(np.array(len(members)), threshold)]
        )
    ]
    hits = Counter(
        hit
        for columns in probe_posting_lists(*np.array(sorted(postings)).T, threshold)
        for hit in zip(*columns)
    )
    candidates = {
        (left, right)
        for (left, right, min_hits), count in hits.items()
        if count >= min_hits
    }
    similar_pairs = {
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(*(sets[i] for i in pair), threshold)
    }
    assert similar_pairs <= candidates and len(candidates) < 2 * len(similar_pairs)


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_tile"), [(3, "0.9", 16), (5, "0.8", 256)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, sets_per_tile, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rows = make_mixed_corpus()
    sets, edges = similar_pairs_by_brute_force(rows, width, Fraction(threshold))
    roots = smallest_reachable(sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    joined_df = jaccard_join(
        create_documents_df(spark, rows),
        width,
        float(threshold),
        counter_bits=16,
        sets_per_tile=sets_per_tile,
    )
    expected = [
        (doc_id, len(members), roots[doc_id], degrees[doc_id])
        for doc_id, members in sets.items()
    ]
    assert row_multiset(
        joined_df.select("doc_id", "n_shingles", "component_id", "n_links")
    ) == row_multiset(expected)


def test_edge_case_rows_match_only_their_duplicates(spark):
    joined_df = jaccard_join(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (9100, "A  TEXT without any\nid")]
        ),
        counter_bits=12,
    )
    expected = [
        (doc_id, doc_id, int(doc_id == 9006))
        for doc_id, _ in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    expected += [(None, 9100, 1), (9100, 9100, 1)]
    assert row_multiset(
        joined_df.select("doc_id", "component_id", "n_links")
    ) == row_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    rows = make_mixed_corpus()
    root_ids = set(
        smallest_reachable(
            *similar_pairs_by_brute_force(rows, 5, Fraction(4, 5))
        ).values()
    )
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS).withColumns(
        {"first_doc": F.lit(1), "row_key": F.lit(2)}
    )
    expected = [*(row for row in rows if row[0] in root_ids), *set(EDGE_CASE_ROWS)]
    assert row_multiset(
        drop_near_duplicates(docs_df, counter_bits=16, sets_per_tile=8)
    ) == row_multiset((*row, 1, 2) for row in expected)


def test_jaccard_join_handles_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, []), counter_bits=8).collect() == []
