"""Jobs that run the declared data quality checks for one layer.

Models stored in `warehouse` are checked as stored; the rest are computed from the current raw tables.
A failing check never stops the others. Each job replaces its report in the `audit` schema of
`warehouse` and returns it, including passing checks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from statmart.operators.quality import ERROR, NO_ROWS, WARN, Check, run_checks
from statmart.plans.expectations import get_checks
from statmart.plans.lineage import (
    COMPACT_MODELS,
    MAIN_MODELS,
    TableRegistry,
    mart_table_name,
)
from statmart.sources.warehouse import Warehouse

STORED_AUDIT = "audit.stored_marts"


def staging_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check the years, levels and lookup keys of the eight staging models."""
    return _run_audit(
        "staging_checks", _get_layer_models("stg_"), spark, source, warehouse
    )


def intermediate_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check the grain, levels and keys of the four intermediate models."""
    return _run_audit(
        "intermediate_checks", _get_layer_models("int_"), spark, source, warehouse
    )


def dimension_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check that the dimensions have unique keys and non-null labels."""
    return _run_audit(
        "dimension_checks", _get_layer_models("dim_"), spark, source, warehouse
    )


def fact_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check the five fact tables for completeness and referential integrity with their dimensions."""
    return _run_audit(
        "fact_checks", _get_layer_models("fct_"), spark, source, warehouse
    )


def compact_checks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check all eleven models of the compact variant."""
    return _run_audit("compact_checks", COMPACT_MODELS, spark, source, warehouse)


def audit_stored_marts(spark: SparkSession, source: str) -> DataFrame:
    """Check the twelve stored marts and flag checks that have more failures than in the previous audit.

    Here `source` is the warehouse; no raw table is read and no mart is modified. `previous_failures`
    is null in the first audit. Each audit replaces ``audit.stored_marts``.
    """
    store = Warehouse(spark, source)
    join_keys = ["model", "column_name", "kind"]
    marts = {
        name: store.read(mart_table_name(name))
        for name, model in MAIN_MODELS.items()
        if model.layout
    }
    report_df = run_checks(marts, get_checks(marts))
    previous_df = (
        store.read(STORED_AUDIT) if store.current(STORED_AUDIT) else report_df.limit(0)
    )
    joined_df = report_df.join(
        previous_df.select(*join_keys, F.col("failures").alias("previous_failures")),
        join_keys,
        "left",
    )
    worsened = F.expr("(failures > previous_failures) IS TRUE AS worsened")
    return store.replace(
        STORED_AUDIT,
        joined_df.select(
            *join_keys, "previous_failures", "failures", "status", worsened
        ),
    )


def write_report(
    name: str, models: Iterable[str], tables: TableRegistry, store: Warehouse
) -> DataFrame:
    """Run the checks for `models` and write the report to ``audit.<name>``."""
    return store.replace(f"audit.{name}", run_checks(tables, get_checks(models)))


@dataclass(frozen=True)
class ValidationResult:
    """A model's row count and check results."""

    row_count: int
    results: list[Row]

    @property
    def errors(self) -> int:
        return sum(result.status == ERROR for result in self.results)

    @property
    def warnings(self) -> int:
        return sum(result.status == WARN for result in self.results)


def validate_model(tables: TableRegistry, name: str) -> ValidationResult:
    """Count a model's rows and run its declared checks, in one scan."""
    check_results = run_checks(
        tables, [Check(name, "*", NO_ROWS), *get_checks([name])]
    ).collect()
    row_count = next(
        result.failures for result in check_results if result.kind == NO_ROWS
    )
    return ValidationResult(
        row_count, [result for result in check_results if result.kind != NO_ROWS]
    )


def _run_audit(
    name: str,
    models: Iterable[str],
    spark: SparkSession,
    source: str,
    warehouse: str | None,
) -> DataFrame:
    return write_report(
        name,
        models,
        TableRegistry(spark, source, warehouse),
        Warehouse(spark, warehouse),
    )


def _get_layer_models(prefix: str) -> list[str]:
    return [name for name in MAIN_MODELS if name.startswith(prefix)]
