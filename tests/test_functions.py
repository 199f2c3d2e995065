"""Tests for column expressions. The malformed names, codes and dates below are synthetic."""

from __future__ import annotations

import itertools
import re
import sys
import unicodedata
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.functions import text
from statmart.functions.columns import row_sum, string_array_literal
from statmart.functions.dates import parse_date
from statmart.functions.geography import (
    POPULATION_LEVELS,
    level_from_blanks,
    level_from_zeros,
    municipality_key,
)
from statmart.functions.industry import COMPACT_SCIAN, SCIAN
from statmart.functions.keys import surrogate_key
from statmart.functions.presence import (
    any_bit_set,
    non_null_bitmasks,
    filter_by_bitmasks,
)
from tests.frames import evaluate, create_df


def assert_maps(spark, expression, cases, schema="x string"):
    inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
    assert dict(zip(cases, evaluate(spark, expression, schema, inputs))) == cases


def test_unicode_spaces_match_space_separator_category():
    separators = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    ]
    assert list(text.UNICODE_SPACES) == separators


def test_trim_strips_space_separators_but_not_tabs(spark):
    padded = f"{text.UNICODE_SPACES}é x{text.UNICODE_SPACES}"
    assert_maps(
        spark,
        text.trim("x"),
        {
            padded: "é x",
            "  x ": "x",
            " \tx\n ": "\tx\n",
            text.UNICODE_SPACES: "",
            None: None,
        },
    )
    assert_maps(
        spark,
        text.blank_to_null("x"),
        {text.UNICODE_SPACES: None, "": None, "\t": "\t", " 09": "09"},
    )


def test_accents_are_folded_once_per_letter_by_default(spark):
    assert_maps(
        spark,
        text.normalize_name("x"),
        {"Más Allá": "mas allá", "Año": "anio", None: None},
    )
    assert_maps(
        spark,
        text.fold_accents("x", first_only=False),
        {"más allá, ñandú, ñu": "mas alla, niandu, niu"},
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aN* \t\n\r\f\váÁéíóúüÑñ\xa0\N{IDEOGRAPHIC SPACE}", max_size=12),
        min_size=40,
        max_size=60,
    )
)
def test_normalize_name_matches_python_reference(spark, names):
    def reference_normalize(name):
        name = re.sub(r"[ \t\n\f\r]+", " ", name.strip(text.UNICODE_SPACES)).lower()
        name = name.lstrip("*").lstrip(" ") if name.startswith("*") else name
        for accented, replacement in zip("áéíóúüñ", [*"aeiouu", "ni"]):
            name = name.replace(accented, replacement, 1)
        return name

    assert_maps(
        spark,
        text.normalize_name("x"),
        {name: reference_normalize(name) for name in names},
    )


def test_extracts_label_and_unit_from_description(spark):
    cases = {
        "Ventas (pesos): nota": ["Ventas", "pesos"],
        "Ventas: nota (a)": ["Ventas", "a"],
        "Ventas () ( miles )": ["Ventas", "miles"],
        "Ventas (a (b) c)": ["Ventas", "a (b"],
        "Ventas ( ) (b)": ["Ventas", None],
        "Ventas\nnetas (sin cerrar": ["Ventas\nnetas", None],
        "(pesos)": ["", "pesos"],
        None: [None, None],
    }
    assert_maps(
        spark, F.array(text.short_description("x"), text.extract_unit("x")), cases
    )
    assert_maps(
        spark,
        text.short_description("x", stops="("),
        {"Ventas: nota (a)": "Ventas: nota"},
    )


def test_search_ignores_case_but_not_accents_and_has_no_wildcards(spark):
    cases = {
        "Fracción 5%_": True,
        "FRACCIÓN 5%_": True,
        "Fraccion 5%_": False,
        "fracción 5ab": False,
        None: None,
    }
    assert_maps(spark, text.contains_ignoring_case("x", "CIÓN 5%_"), cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "\xa005/01/2024 ": date(2024, 1, 5)}
    invalid = ["2023-02-29", "13/13/2024", "0000-01-01", "", None]
    invalid += ["2024-1-5", "2024", "2024-01-05 10:00", "2024-01-05\n"]
    assert_maps(spark, parse_date("x"), {**valid, **dict.fromkeys(invalid)})


def test_level_from_blank_codes(spark):
    cases = {(" ", ""): "nacional", ("14", ""): "entidad", ("14", "039"): "municipio"}
    unknown = dict.fromkeys([("", "039"), (None, ""), ("14", None)])
    assert_maps(
        spark, level_from_blanks("a", "b"), {**cases, **unknown}, "a string, b string"
    )


def test_level_from_zero_codes(spark):
    codes = ("14", "039", "0001", "0123", "007")
    zeros = ("00", "000", "0000", "0000", "000")
    cases = {
        codes[:depth] + zeros[depth:]: level
        for depth, level in enumerate(POPULATION_LEVELS)
    }
    cases |= {
        (None,) * 5: "manzana",
        ("14", "039", "0000", None, "000"): "ageb",
        (None, *zeros[1:]): "entidad",
    }
    assert_maps(
        spark,
        level_from_zeros(*"abcde"),
        cases,
        ", ".join(f"{name} string" for name in "abcde"),
    )


def test_municipality_key_is_null_for_total_rows(spark):
    cases = {("14", "039"): "14039", ("14", None): None}
    assert_maps(spark, municipality_key(), cases, "cve_ent string, cve_mun string")


def test_sector_parent_and_ancestor_codes(spark):
    codes = F.array(
        SCIAN.sector_code("c"),
        SCIAN.parent_code("c", "l"),
        SCIAN.ancestor_code("c", "l", "rama"),
    )
    cases = {
        ("31-33", "sector"): ["31-33", None, None],
        ("321", "subsector"): ["31-33", "31-33", None],
        ("4931", "rama"): ["48-49", "493", "4931"],
        ("461110", "clase"): ["46", "46111", "4611"],
        ("461110", "otro"): ["46", None, None],
    }
    assert_maps(spark, codes, cases, "c string, l string")
    compact_cases = {("493", "subsector"): "49", ("461110", "clase"): None}
    assert_maps(
        spark, COMPACT_SCIAN.parent_code("c", "l"), compact_cases, "c string, l string"
    )


def test_surrogate_keys_are_unique_per_distinct_tuple(spark):
    tuples = list(
        itertools.product([None, "", "-", "1", "12", "2", "1:1", "0:"], repeat=3)
    )
    keys = evaluate(
        spark, surrogate_key("a", "b", "c"), "a string, b string, c string", tuples * 2
    )
    assert len(set(keys)) == len(tuples)
    assert all(re.fullmatch("[0-9a-f]{32}", key) for key in keys)


def test_string_array_literal_preserves_special_characters(spark):
    values = [
        "d'un",
        "a\\",
        "\\n",
        "\\%",
        "${spark.app.name}",
        "línea\nnueva",
        "",
        None,
    ]
    assert spark.range(1).select(string_array_literal(values)).first()[0] == values


def test_row_sum_skips_nulls(spark):
    cases = {(1.0, 2.0): 3.0, (None, 0.0): 0.0, (None, None): None}
    assert_maps(spark, row_sum(["a", "b"]), cases, "a double, b double")


def test_non_null_bitmasks_support_more_than_64_measures(spark):
    names = [f"m{index}" for index in range(130)]
    non_null_indices = [("a", {0, 62}), ("a", {63, 129}), ("b", set())]
    rows = [
        (key, *(0.0 if index in indices else None for index in range(130)))
        for key, indices in non_null_indices
    ]
    wide_df = create_df(
        spark, ", ".join(["k string", *(f"{name} double" for name in names)]), rows
    )
    masks_df = wide_df.groupBy("k").agg(non_null_bitmasks(names).alias("masks"))
    result_df = masks_df.select(
        "k",
        any_bit_set("masks"),
        filter_by_bitmasks(string_array_literal(names), "masks"),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", True, ["m0", "m62", "m63", "m129"]),
        ("b", False, []),
    ]
