"""Formats conversations as training windows within a token budget, using only built-in DataFrame functions.

Prefix sums of token counts assign each turn to one window, in which it is a target. A window starts with the
conversation's system turn and a limited history of earlier turns. These repeated turns are masked from the loss,
so every assistant message is trained on exactly once. No step holds more than one window or a small chunk of turns,
regardless of conversation length.

A turn is rendered as ``<|role|>``, a newline, the text and ``</s>``. Control strings in a role or text are escaped
by inserting a backslash after their first character; `unescape` removes it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.llm.frames import stored

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>"
# This template's delimiters, plus the special tokens of common chat tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
TOKENS_PER_TURN = 4

_TURNS_PER_CHUNK = 256
_WORD_PIECE_PATTERN = r"[\p{L}\p{M}]{1,4}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"


def _build_escape_pattern(infix: str) -> str:
    return "|".join(
        rf"(?<={re.escape(marker[0])}){infix}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )


def escape_control_strings(text: Column) -> Column:
    """Escape every control string with a backslash, including those that already look escaped."""
    return F.when(
        _may_contain_control_string(text),
        F.regexp_replace(text, _build_escape_pattern(""), r"\\"),
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.when(
        text.contains("\\"), F.regexp_replace(text, _build_escape_pattern(r"\\"), "")
    ).otherwise(text)


def _may_contain_control_string(text: Column) -> Column:
    return F.greatest(
        *(
            text.contains(prefix)
            for prefix in sorted({marker[0] for marker in CONTROL_STRINGS})
        )
    )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count without a vocabulary: a token is up to 4 letters, up to 3 digits, or one symbol."""
    return F.regexp_count(text, F.lit(_WORD_PIECE_PATTERN))


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows into one row per training window.

    The output columns are ``conv_id``; ``window``, the sort key within the conversation; the formatted ``text``;
    ``n_tokens``; ``n_repeated``, the number of leading turns repeated as context; ``loss_spans``, the 0-based
    ``start`` and ``length`` in characters of each target assistant message; and ``over_budget``.

    A window holds at most `budget` tokens, of which at most `history` come from earlier turns. Turns are never
    split: one that does not fit alongside the system turn gets its own window, flagged ``over_budget``. The system
    turn is the first turn, if it has that role. It is repeated in every window unless it exceeds half of
    ``budget - history``, in which case it is a regular turn. `count_tokens` may also return a column of exact counts.

    Null texts and roles are treated as empty strings. Null ids form one conversation. Turns are ordered by ``turn``
    with nulls last, then by role and text; duplicate rows are kept. Other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError(
            f"history must be at least 0 and less than the budget, not {history} of {budget}"
        )
    offsets_df = stored(_with_prefix_sums(turns, count_tokens, (budget - history) // 2))
    body_df = offsets_df.filter("start >= 0").withColumn(
        "stride", budget - history - F.col("system_tokens")
    )
    targets_df = body_df.withColumn("window", _target_window(history))
    # The system turn has a negative offset. It is a target in the first window, which begins at 0.
    system_df = offsets_df.filter("start < 0")

    spans_df = targets_df.groupBy("conversation", "window", "stride").agg(
        F.min("start").alias("begin"),
        F.max(F.col("start") + F.col("tokens")).alias("end"),
    )
    history_start = F.greatest(
        F.col("begin") - history, F.col("end") - F.col("stride") - history, F.lit(0)
    )
    lookback_df = spans_df.withColumn("earliest", history_start).filter(
        "earliest < begin"
    )
    range_join_bins = F.explode(
        F.expr("sequence(earliest div stride, (begin - 1) div stride)")
    )
    history_df = (
        lookback_df.select(
            "conversation", "window", "earliest", "begin", range_join_bins.alias("cell")
        )
        .join(
            body_df.withColumn("cell", F.expr("start div stride")),
            ["conversation", "cell"],
        )
        .filter("start >= earliest AND start < begin")
    )
    window_system_df = system_df.join(spans_df, "conversation", "left").fillna(
        {"window": 0, "begin": 0}
    )

    def select_window_turns(df: DataFrame, is_repeated: Column) -> DataFrame:
        turn = F.struct(
            "start", "tokens", "role", "text", is_repeated.alias("repeated")
        )
        return df.select("conversation", "window", turn.alias("turn"))

    windows_df = (
        select_window_turns(targets_df, F.lit(False))
        .union(select_window_turns(history_df, F.lit(True)))
        .union(select_window_turns(window_system_df, F.col("begin") > 0))
        .groupBy("conversation", "window")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    return _render_windows(windows_df).withColumn(
        "over_budget", F.col("n_tokens") > budget
    )


def _with_prefix_sums(
    turns: DataFrame, count_tokens: Callable[[Column], Column], max_system_tokens: int
) -> DataFrame:
    """Add ``start``, each turn's token offset, measured from the end of the system turn if one is retained.

    Prefix sums are computed within chunks of consecutive turn numbers, then across the chunk totals.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    normalized_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.floor(F.col("turn") / _TURNS_PER_CHUNK), F.lit(2**63 - 1)).alias(
            "run"
        ),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (F.greatest(count_tokens(text), F.lit(0)) + TOKENS_PER_TURN)
        .cast("long")
        .alias("tokens"),
    )
    chunk_window = Window.partitionBy("conversation", "run").orderBy(
        "turn", "role", "text"
    )
    tokens_before = F.sum("tokens").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("tokens")
    prefix_sums_df = stored(normalized_df.withColumn("before", tokens_before))

    is_system_candidate = (
        (F.col("before") == 0)
        & (F.col("role") == "system")
        & (F.col("tokens") <= max_system_tokens)
    )
    conversation_window = Window.partitionBy("conversation").orderBy("run")
    chunk_offsets_df = (
        prefix_sums_df.groupBy("conversation", "run")
        .agg(
            F.sum("tokens").alias("total"),
            F.max(F.when(is_system_candidate, F.col("tokens")).otherwise(0)).alias(
                "system"
            ),
        )
        .select(
            "conversation",
            "run",
            (F.sum("total").over(conversation_window) - F.col("total")).alias(
                "run_start"
            ),
            F.first("system").over(conversation_window).alias("system_tokens"),
        )
    )
    return prefix_sums_df.join(chunk_offsets_df, ["conversation", "run"]).select(
        "conversation",
        (F.col("run_start") + F.col("before") - F.col("system_tokens")).alias("start"),
        "tokens",
        "system_tokens",
        escape_control_strings(F.col("role")).alias("role"),
        escape_control_strings(F.col("text")).alias("text"),
    )


def _target_window(history: int) -> Column:
    """Return the number of the window in which a turn is a target.

    Step ``k`` covers the tokens from ``k * stride`` to ``history + (k + 1) * stride``. A turn is assigned to window
    ``2k`` for the first step that covers its end. If it starts before that step, it gets its own window, ``2k - 1``.
    """
    step = F.greatest(F.expr(f"(start + tokens - {history} - 1) div stride"), F.lit(0))
    return 2 * step - (F.col("start") < step * F.col("stride")).cast("long")


def _render_windows(windows_df: DataFrame) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(ROLE_START),
            turn["role"],
            F.lit(ROLE_END),
            turn["text"],
            F.lit(TURN_END),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["written"] + len(ROLE_START) + F.length(turn["role"]) + len(ROLE_END)
        )
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        is_target = (turn["role"] == "assistant") & ~turn["repeated"]
        spans = F.when(is_target, F.concat(acc["spans"], F.array(span))).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + F.length(turn["text"]) + len(TURN_END)).alias("written"),
            spans.alias("spans"),
        )

    initial_acc = F.struct(
        F.lit(0).alias("written"),
        F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return windows_df.select(
        "conversation.conv_id",
        "window",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate(
            "turns.tokens", F.lit(0).cast("long"), lambda total, tokens: total + tokens
        ).alias("n_tokens"),
        F.size(F.array_remove("turns.repeated", False)).alias("n_repeated"),
        F.aggregate("turns", initial_acc, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows, adding ``turns`` (``role`` and ``text`` of each non-repeated turn) and ``loss_text``."""

    def parse_turn(rendered: Column) -> Column:
        body = F.substr(rendered, F.lit(len(ROLE_START) + 1))
        role_end = F.instr(body, ROLE_END)
        role = F.left(body, role_end - 1)
        text = F.substr(body, role_end + len(ROLE_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span(span: Column) -> Column:
        return F.substr("text", span["start"] + 1, span["length"])

    rendered_turns = F.split("text", re.escape(TURN_END))
    target_turns = F.filter(
        rendered_turns,
        lambda rendered, index: (index >= F.col("n_repeated")) & (rendered != ""),
    )
    loss_text = F.array_join(
        F.transform(F.transform("loss_spans", extract_span), unescape), ""
    )
    return windows_df.withColumns(
        {"turns": F.transform(target_turns, parse_turn), "loss_text": loss_text}
    )
