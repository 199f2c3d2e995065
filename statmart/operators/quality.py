"""Data quality checks: list the failing rows, or report failure counts for many checks at once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.keys import label_codes
from statmart.operators.reshape import explode_named_array
from statmart.sources.seeds import inline_table

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
# Every row fails this kind of check, so it yields a table's row count in the same scan as its other checks.
NO_ROWS = "no_rows"

PASS = "pass"
WARN = "warn"
ERROR = "error"

REPORT_SCHEMA = (
    "model string, column_name string, kind string, failures bigint, status string"
)


def find_missing_values(
    df: DataFrame, required: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with the row's `id_cols` and the `column_name`."""
    null_flags = F.array(*(F.when(F.col(column).isNull(), True) for column in required))
    return explode_named_array(
        df.select(*id_cols, null_flags.alias("_gap")), "_gap", required, "column_name"
    ).drop("_gap")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Return each non-null `bad_value` outside its column's accepted values, with `column_name` and `row_count`."""
    invalid = F.array(
        *(_value_if_unaccepted(column, values) for column, values in accepted.items())
    )
    invalid_df = explode_named_array(
        df.select(invalid.alias("bad_value")),
        "bad_value",
        list(accepted),
        "column_name",
    )
    return invalid_df.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def _value_if_unaccepted(column: str, values: Sequence) -> Column:
    return F.when(~F.col(column).isin(*values), F.col(column).cast("string"))


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model.

    `values` lists the allowed values of an accepted-values check, and `parent` is the model and column
    that a relationship check references. A failing check reports its `severity`, `ERROR` or `WARN`.
    """

    model: str
    column: str
    kind: str
    severity: str = ERROR
    values: tuple = ()
    parent: tuple[str, str] | None = None


def define_checks(
    model: str,
    *,
    key: str | None = None,
    filled: Sequence[str] = (),
    usually_filled: Sequence[str] = (),
    accepted: Mapping[str, Sequence] | None = None,
    references: Mapping[str, tuple[str, str]] | None = None,
) -> list[Check]:
    """Declare a model's checks. `key` must be unique and non-null; nulls in `usually_filled` columns only warn."""
    return [
        *(Check(model, key, kind) for kind in (UNIQUE, NOT_NULL) if key),
        *(Check(model, column, NOT_NULL) for column in filled),
        *(Check(model, column, NOT_NULL, WARN) for column in usually_filled),
        *(
            Check(model, column, ACCEPTED_VALUES, values=tuple(v))
            for column, v in (accepted or {}).items()
        ),
        *(
            Check(model, column, RELATIONSHIPS, parent=parent)
            for column, parent in (references or {}).items()
        ),
    ]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check: `model`, `column_name`, `kind`, `failures` and `status`.

    `failures` counts null rows (not_null), duplicated values (unique), distinct invalid values
    (accepted_values) or rows with no match in the parent (relationships). Only not_null fails on nulls.

    Each table is scanned once, however many checks it has. The scan emits the values that could fail
    a check, parent tables emit their referenced keys, and a single aggregation matches the two.
    Map-side partial aggregation handles skew: even a value held by a third of the rows is shuffled
    only once per task.
    """
    if not checks:
        raise ValueError("a report needs at least one check")
    probes_by_model = defaultdict(list)
    for check_no, check in enumerate(checks):
        probes_by_model[check.model].append(
            _Probe(check_no, _candidate_failure_value(check), vouches=False)
        )
        if check.parent:
            parent, column = check.parent
            probes_by_model[parent].append(
                _Probe(check_no, F.col(column).cast("string"), vouches=True)
            )
    values_df = reduce(
        DataFrame.union,
        (
            _evaluate_probes(tables[model], probes)
            for model, probes in probes_by_model.items()
        ),
    )

    counts_df = (
        values_df.groupBy("check_no", "value")
        .agg(F.count("*").alias("rows"), F.bool_or("vouched").alias("vouched"))
        .filter(~F.col("vouched"))
        .groupBy("check_no")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("distinct_values"),
            F.count_if(F.col("rows") > 1).alias("repeated_values"),
        )
    )
    checks_df = inline_table(
        values_df.sparkSession,
        [
            (check_no, c.model, c.column, c.kind, c.severity)
            for check_no, c in enumerate(checks)
        ],
        "check_no int, model string, column_name string, kind string, severity string",
    )
    count_by_kind = {
        UNIQUE: F.col("repeated_values"),
        ACCEPTED_VALUES: F.col("distinct_values"),
    }
    failures = F.coalesce(
        label_codes("kind", count_by_kind, fallback=F.col("rows")), F.lit(0)
    )
    status = F.when(failures == 0, PASS).otherwise(F.col("severity"))
    return checks_df.join(counts_df, "check_no", "left").select(
        "model",
        "column_name",
        "kind",
        failures.alias("failures"),
        status.alias("status"),
    )


class _Probe(NamedTuple):
    check_no: int
    value: Column
    vouches: bool


def _candidate_failure_value(check: Check) -> Column:
    """Return the row's value as a string if it could fail the check, otherwise null."""
    if check.kind == NO_ROWS:
        return F.lit("")
    if check.kind == NOT_NULL:
        return F.when(F.col(check.column).isNull(), "")
    if check.kind == ACCEPTED_VALUES:
        return _value_if_unaccepted(check.column, check.values)
    if check.kind in (UNIQUE, RELATIONSHIPS):
        return F.col(check.column).cast("string")
    raise ValueError(f"unknown kind of check: {check.kind!r}")


def _evaluate_probes(df: DataFrame, probes: Sequence[_Probe]) -> DataFrame:
    check_numbers, values, parent_flags = map(list, zip(*probes))
    packed_df = df.select(F.array(*values).alias("values"))
    exploded_df = packed_df.select(F.posexplode_outer("values").alias("probe", "value"))
    probe_index = F.col("probe")
    return exploded_df.filter(F.col("value").isNotNull()).select(
        F.lit(check_numbers)[probe_index].alias("check_no"),
        "value",
        F.lit(parent_flags)[probe_index].alias("vouched"),
    )
