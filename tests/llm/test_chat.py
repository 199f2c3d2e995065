"""Tests for chat formatting and windowing. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from statmart.llm.chat import (
    CONTROL_STRINGS,
    TOKENS_PER_TURN,
    escape_control_strings,
    format_windows,
    parse_windows,
    unescape,
)
from tests.frames import evaluate, create_df, explain_plan

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [*CONTROL_STRINGS, *"<>|[]/\\\n$é😀", "s>", "INST]", "/s>"]


def collect_windows(spark, rows, **options):
    turns = (
        create_df(spark, SCHEMA, rows)
        .coalesce(2)
        .withColumns({"window": F.lit("mine"), "tokens": F.lit(-1)})
    )
    windows = parse_windows(format_windows(turns, count_tokens=F.length, **options))
    assert "Python" not in explain_plan(windows)
    return windows.orderBy("conv_id", "window").collect()


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))
        for _ in range(3000)
    ]
    escaped = evaluate(
        spark, escape_control_strings(F.col("text")), "text string", zip(texts)
    )
    assert not [
        text
        for text in escaped
        for control_string in CONTROL_STRINGS
        if control_string in text
    ]
    assert (
        evaluate(spark, unescape(F.col("text")), "text string", zip(escaped)) == texts
    )


def test_later_window_repeats_system_turn_and_history_outside_loss_spans(spark):
    turns = [
        ("system", "S"),
        ("user", "Q1"),
        ("assistant", "A1"),
        ("user", "Q2"),
        ("assistant", "A2"),
    ]
    first, second = collect_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], budget=28, history=11
    )
    assert (
        first.text
        == "<|system|>\nS</s><|user|>\nQ1</s><|assistant|>\nA1</s><|user|>\nQ2</s>"
    )
    assert (first.n_tokens, first.n_repeated, first.loss_spans) == (23, 0, [(45, 2)])
    assert second.text == "<|system|>\nS</s><|user|>\nQ2</s><|assistant|>\nA2</s>"
    assert (second.n_tokens, second.n_repeated, second.loss_text) == (17, 2, "A2")


@pytest.mark.parametrize(("budget", "history"), [(120, 40), (70, 0)])
def test_windows_respect_token_budget_and_cover_each_turn_once(spark, budget, history):
    rng, conversations = random.Random(12), {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "<|x|>\n"], k=conv_id % 9 or 600
        )
        conversations[conv_id] = [
            (
                role,
                "".join(
                    rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.choice([0, 3, 9, 60]))
                ),
            )
            for role in roles
        ]
    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    def count_tokens(turns):
        return sum(len(text) + TOKENS_PER_TURN for _, text in turns)

    actual = collect_windows(spark, rows, budget=budget, history=history)
    assert {window.conv_id for window in actual} == set(conversations)
    for conv_id, windows in groupby(actual, key=lambda window: window.conv_id):
        turns, offset = conversations[conv_id], 0
        system_turns = (
            turns[:1]
            if turns[0][0] == "system"
            and count_tokens(turns[:1]) <= (budget - history) // 2
            else []
        )
        for window in windows:
            new_turns = turns[offset : offset + len(window.turns)]
            system_prefix = system_turns if offset else []
            history_turns = turns[
                offset - (window.n_repeated - len(system_prefix)) : offset
            ]
            assert window.turns == new_turns and window.n_tokens == count_tokens(
                system_prefix + history_turns + new_turns
            )
            assert window.loss_text == "".join(
                text for role, text in new_turns if role == "assistant"
            )
            assert count_tokens(history_turns) <= history and window.over_budget == (
                window.n_tokens > budget
            )
            assert (
                not window.over_budget
                or len(system_prefix + history_turns + new_turns)
                == len(system_turns) + 1
            )
            offset += len(new_turns)
        assert offset == len(turns)


def test_handles_nulls_ties_duplicates_and_system_only_conversation(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        (1, 0, "system", "alone"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "c"),
        (2, 1, "assistant", "c"),
    ]
    assert [
        (window.conv_id, window.turns, window.loss_text)
        for window in collect_windows(spark, rows)
    ] == [
        (None, [("", ""), ("user", "last")], ""),
        (1, [("system", "alone")], ""),
        (
            2,
            [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")],
            "cc",
        ),
    ]


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert collect_windows(spark, []) == []
    with pytest.raises(ValueError, match="history"):
        collect_windows(spark, [], budget=10, history=10)
