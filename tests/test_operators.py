from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmart.operators import sizing
from statmart.operators.hierarchy import get_ancestors, reconcile_totals
from statmart.operators.history import merge_scd2
from statmart.operators.joins import (
    as_of_join,
    flag_members,
    lookup_join,
    fuzzy_join,
    find_orphans,
)
from statmart.operators.profiling import count_changes
from statmart.operators.quality import Check, run_checks, define_checks
from statmart.operators.ranking import (
    first_per_key,
    add_row_numbers,
    paginate,
    get_top_rows,
)
from statmart.operators.reshape import aggregate_and_unpivot, unpivot
from statmart.operators.selection import get_facet_values, filter_by_selection
from tests.frames import row_multiset, create_df, explain_plan


def test_unpivot_drops_nulls_and_keeps_zeros(spark):
    wide_df = create_df(
        spark,
        "k string, a double, b int",
        [("x", 0.0, None), (None, 1.5, 2), ("empty", None, None)],
    )
    long_df = unpivot(wide_df, ["k"], ["a", "b"], "name", "value", position="place")
    assert long_df.columns == ["k", "name", "place", "value"]
    assert row_multiset(long_df) == row_multiset(
        [("x", "a", 1, 0.0), (None, "a", 1, 1.5), (None, "b", 2, 2.0)]
    )


def test_aggregate_and_unpivot_matches_unpivot_then_aggregate(spark):
    wide_df = create_df(
        spark,
        "k string, a double, b double",
        [("x", 1.0, None), ("x", 2.0, None), (None, None, 4.0)],
    )
    expected_df = (
        wide_df.unpivot("k", ["a", "b"], "name", "value")
        .dropna(subset="value")
        .groupBy("k", "name")
        .sum("value")
    )
    assert row_multiset(
        aggregate_and_unpivot(wide_df, ["k"], ["a", "b"], "sum", "name", "value")
    ) == row_multiset(expected_df)


def test_lookup_join_keeps_unmatched_rows_and_never_matches_null_keys(spark):
    fact_df = create_df(spark, "a int, b string", [(1, "x"), (1, None), (2, "x")])
    dimension_df = create_df(
        spark,
        "a int, b string, label string",
        [(1, "x", "one"), (1, "x", "uno"), (1, None, "null")],
    )
    joined_df = lookup_join(fact_df, dimension_df, {"a": "a", "b": "b"}, ["label"])
    assert row_multiset(joined_df) == row_multiset(
        [(1, "x", "one"), (1, "x", "uno"), (1, None, None), (2, "x", None)]
    )


@pytest.mark.parametrize("small_bytes", [sizing.SMALL_BYTES, 0])
def test_membership_flags_and_orphans(spark, monkeypatch, small_bytes):
    monkeypatch.setattr(sizing, "SMALL_BYTES", small_bytes)
    df = create_df(spark, "k string", [("a",), ("b",), (None,)])
    reference_df = create_df(spark, "k string", [("a",), ("a",), (None,)])
    assert row_multiset(flag_members(df, reference_df, "k", "flag")) == row_multiset(
        [("a", True), ("b", False), (None, False)]
    )
    assert row_multiset(find_orphans(df, "k", reference_df, "k")) == row_multiset(
        [("b",)]
    )


def test_as_of_join_matches_brute_force(spark):
    left_rows = [
        (key, time) for key in ("a", "b", "c", None) for time in (None, 1, 2, 2, 3, 9)
    ]
    right_rows = [
        ("a", 2, "a2"),
        ("a", 5, None),
        ("a", None, "undated"),
        ("b", 1, "b1"),
        (None, 1, "keyless"),
    ]

    def find_latest_match(key, time):
        candidates = [
            row
            for row in right_rows
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return (
            max(candidates, key=lambda row: row[1])[1:] if candidates else (None, None)
        )

    joined_df = as_of_join(
        create_df(spark, "k string, t int", left_rows),
        create_df(spark, "k string, s int, v string", right_rows),
        *"kts",
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, *find_latest_match(*row)) for row in left_rows
    )


def test_fuzzy_join_matches_brute_force(spark):
    @cache
    def levenshtein(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(7)
    words = sorted(
        {
            "".join(rng.choices("abñ\N{GRINNING FACE}", k=rng.randint(0, 9)))
            for _ in range(300)
        }
    )
    candidates = [(word, code) for code, word in enumerate(words[5::25])]

    def find_closest_match(word):
        distance, candidate, code = min(
            (levenshtein(word, candidate), candidate, code)
            for candidate, code in candidates
        )
        return (
            (word, candidate, code, distance)
            if distance <= 2
            else (word, None, None, None)
        )

    names_df = create_df(spark, "name string", [(word,) for word in words])
    joined_df = fuzzy_join(
        names_df,
        "name",
        create_df(spark, "known string, code int", candidates),
        "known",
        2,
    )
    assert row_multiset(joined_df) == row_multiset(map(find_closest_match, words))


def test_nulls_sort_last_in_both_directions(spark):
    df = create_df(
        spark,
        "k string, year int",
        [("a", 2019), ("a", None), ("a", 2024), (None, None), (None, 2010)],
    )
    assert row_multiset(first_per_key(df, ["k"], ["-year"])) == row_multiset(
        [("a", 2024), (None, 2010)]
    )
    earliest_df = get_top_rows(df, ["year", "k"], 4)
    assert row_multiset(earliest_df) == row_multiset(
        [(1, None, 2010), (2, "a", 2019), (3, "a", 2024), (4, "a", None)]
    )


def test_get_top_rows_limits_each_partition_before_shuffle(spark):
    df = spark.range(10_000).withColumn("k", F.col("id") % 3)
    assert "TakeOrderedAndProject" in explain_plan(get_top_rows(df, ["-id"], 1000))
    assert "row_number(), 1000, Partial" in explain_plan(
        get_top_rows(df, ["-id"], 1000, per=["k"])
    )


def test_add_row_numbers_is_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": [*range(900), None], "cold": [5, 7], None: list(range(150))}
    rows = [(key, value) for key, values in groups.items() for value in values]
    random.Random(1).shuffle(rows)
    numbered_df = add_row_numbers(
        create_df(spark, "k string, v int", rows), ["v"], per=["k"]
    )
    assert row_multiset(numbered_df) == row_multiset(
        (n, key, value)
        for key, values in groups.items()
        for n, value in enumerate(values, 1)
    )


def test_pagination_has_no_overlaps_or_gaps(spark):
    numbered_df = get_top_rows(spark.range(9), ["id"], 7)
    pages = [
        [row.id for row in paginate(numbered_df, 3, page).collect()]
        for page in (1, 2, 3, 4)
    ]
    assert pages == [[0, 1, 2], [3, 4, 5], [6], []]
    with pytest.raises(ValueError):
        paginate(numbered_df, 3, 0)


def test_selection_and_facets(spark):
    df = create_df(
        spark, "k string, n int", [("a", 1), ("a", None), ("", 2), (None, 3)]
    )
    assert row_multiset(filter_by_selection(df, k=["a", None], n=[])) == row_multiset(
        [("a", 1), ("a", None)]
    )
    facets_df = get_facet_values(df, {"keys": ("k", {}), "of_a": ("n", {"k": "a"})})
    assert row_multiset(facets_df) == row_multiset(
        [("keys", "a"), ("keys", ""), ("keys", None), ("of_a", "1"), ("of_a", None)]
    )


def test_get_ancestors_stops_at_missing_parents_and_cycles(spark):
    edges = [
        ("root", None),
        ("leaf", "root"),
        ("lost", "missing"),
        ("x", "y"),
        ("y", "x"),
        ("own", "own"),
    ]
    ancestors_df = get_ancestors(
        create_df(spark, "code string, parent string", edges), "code", "parent"
    )
    assert row_multiset(ancestors_df) == row_multiset(
        [*((code, code) for code, _ in edges), ("leaf", "root"), ("x", "y"), ("y", "x")]
    )


def test_reconcile_totals_uses_null_safe_key_matching(spark):
    rows = [(None, "p", None, 10.0), (None, "a", "p", 4.0), (None, "b", "p", None)]
    rows += [(1, "a", "p", 2.0), (1, "q", None, 1.0)]
    df = create_df(spark, "year int, code string, parent string, v double", rows)
    parent_key = F.when(
        F.col("parent").isNotNull(), F.struct("year", F.col("parent").alias("code"))
    )
    reconciled_df = reconcile_totals(df, F.struct("year", "code"), parent_key, "v")
    assert row_multiset(reconciled_df) == row_multiset(
        [(None, "p", 2, 4.0, 10.0, 6.0), (1, "p", 1, 2.0, None, None)]
    )


def test_merge_scd2_opens_closes_and_corrects_versions(spark):
    def merge_edition(history_df, year, **text_by_key):
        edition_df = create_df(
            spark,
            "k string, text string, valid_from int",
            [(*item, year) for item in text_by_key.items()],
        )
        merged_df = merge_scd2(history_df, edition_df, ["k"], "text")
        return create_df(
            spark, merged_df.schema.toNullable().toDDL(), merged_df.collect()
        )

    history_df = merge_edition(
        merge_edition(merge_edition(None, 1, a="x", b=None), 2, a="y"), 3, a="x", b=None
    )
    a_v1 = ("a", 1, "x", 1, 2, False)
    b_v1 = ("b", 1, None, 1, None, True)
    assert row_multiset(history_df) == row_multiset(
        [a_v1, ("a", 2, "y", 2, 3, False), ("a", 3, "x", 3, None, True), b_v1]
    )
    assert row_multiset(merge_edition(history_df, 3, a="x", b=None)) == row_multiset(
        history_df
    )
    assert row_multiset(merge_edition(history_df, 3, a="y")) == row_multiset(
        [a_v1, ("a", 2, "y", 2, None, True), b_v1]
    )


def test_run_checks_counts_failures_per_check_type(spark):
    tables = {
        "child": create_df(
            spark,
            "k string",
            [(key,) for key in ["a", "b", "b", "b", "c", "c", "", None, None]],
        ),
        "parent": create_df(spark, "k string", [("a",), ("c",), ("unused",), (None,)]),
        "empty": create_df(spark, "k string", []),
    }
    checks = [
        *define_checks(
            "child",
            key="k",
            accepted={"k": ["a", "c"]},
            references={"k": ("parent", "k")},
        ),
        *define_checks(
            "parent", usually_filled=["k"], references={"k": ("parent", "k")}
        ),
        *define_checks("empty", key="k"),
    ]
    assert row_multiset(run_checks(tables, checks).drop("column_name")) == row_multiset(
        [
            ("child", "not_null", 2, "error"),
            ("child", "unique", 2, "error"),
            ("child", "accepted_values", 2, "error"),
            ("child", "relationships", 4, "error"),
            ("parent", "not_null", 1, "warn"),
            ("parent", "relationships", 0, "pass"),
            ("empty", "not_null", 0, "pass"),
            ("empty", "unique", 0, "pass"),
        ]
    )
    with pytest.raises(ValueError, match="unknown kind"):
        run_checks(tables, [Check("child", "k", "positive")])


@pytest.mark.parametrize("by", [[], ["year"], ["year", "a"]])
def test_count_changes_matches_multiset_difference_for_any_grouping(spark, by):
    unchanged_rows = [(1, "x", "y", 1.0), (1, "x", "y", 1.0), (None, None, None, None)]
    before = [
        *unchanged_rows,
        (2, "x", None, 0.0),
        (3, "ab", "c", 1.0),
        (4, "x", "y", 0.0),
        *[(5, "x", "y", 1.0)] * 3,
    ]
    after = [
        *unchanged_rows,
        (2, None, "x", 0.0),
        (3, "a", "bc", 1.0),
        (4, "x", "y", -0.0),
        (5, "x", "y", 1.0),
    ]
    before += [
        (6, "x", "p", 1.0),
        (6, "x", "q", 2.0),
        (7, "gone", "", None),
        (9, "x", "y", 1.0),
    ]
    after += [
        (6, "x", "p", 2.0),
        (6, "x", "q", 1.0),
        *[(8, "new", "", None)] * 2,
        (9, "x", "Y ", 1.0),
    ]
    snapshots = [
        create_df(spark, "year int, a string, b string, slice double", rows)
        for rows in (before, after)
    ]
    expected = (row_multiset(after) - row_multiset(before)).total(), (
        row_multiset(before) - row_multiset(after)
    ).total()
    assert count_changes(*snapshots, by).first() == expected


def test_count_changes_does_not_shuffle_unchanged_new_or_relabelled_groups(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    df = spark.range(300_000).selectExpr(
        "id % 3 AS year", "id % 5 AS label", "xxhash64(id) AS value"
    )
    before_df = df.filter("year < 2")
    after_df = df.replace(0, 9, "label")
    existing_files = list_shuffle_files()
    changes_df = count_changes(before_df, after_df, ["year", "label"])
    assert changes_df.collect() == [(140_000, 40_000)]
    assert (
        0
        < sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 100_000
    )
