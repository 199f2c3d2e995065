"""Jobs that build a complete star schema.

Views are registered by name and tables are replaced in the `mart` schema. A model starts as soon as its
upstream models finish and reads the stored ones from the warehouse. Each table is replaced atomically,
so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from statmart.concurrency import Result, run_concurrently
from statmart.operators.profiling import count_changes
from statmart.operators.quality import REPORT_SCHEMA
from statmart.plans.checks import ValidationResult, validate_model, write_report
from statmart.plans.lineage import (
    COMPACT_MODELS,
    MAIN_MODELS,
    Model,
    TableRegistry,
    raw_inputs,
)
from statmart.sources.schemas import RAW_COLUMNS
from statmart.sources.seeds import inline_table
from statmart.sources.warehouse import Warehouse

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

# A load typically adds or corrects a few years or states, or relabels a few indicators, leaving the rest unchanged.
_CHANGE_GROUP_COLUMNS = ("anio", "cve_ent", "indicador", "descripcion")


def rebuild_marts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the seven dimensions and five fact tables from the raw tables, without validating them.

    Returns the row and column counts of each table as read back after the write.
    """
    tables = TableRegistry(spark, source)
    row_counts = build_models(MAIN_MODELS, tables, Warehouse(spark, warehouse))
    sizes = [
        (name, row_count, len(tables[name].columns))
        for name, row_count in row_counts.items()
    ]
    return inline_table(
        spark, sizes, "table_name string, row_count bigint, column_count int"
    )


def refresh_changed_marts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    changed: Sequence[str] = tuple(RAW_COLUMNS),
) -> DataFrame:
    """Refresh the stored star schema after a load of the `changed` raw tables, and report what changed.

    Only marts that depend on one of those tables, or are not stored yet, are rebuilt. Versions are
    compared as multisets of whole rows, so a relabeled row counts as one removal and one addition. The report
    is also written to ``audit.mart_changes``.
    """
    if unknown := sorted(set(changed) - set(RAW_COLUMNS)):
        raise ValueError(f"no raw table {unknown}; the tables are {list(RAW_COLUMNS)}")
    store = Warehouse(spark, warehouse)
    tables = TableRegistry(spark, source, store.root)

    def refresh_mart(name: str) -> tuple:
        was_stored = tables.is_stored(name)
        before_df = tables[name] if was_stored else tables.derive(name).limit(0)
        is_stale = not was_stored or not raw_inputs(name).isdisjoint(changed)
        bucket_by = [
            column for column in _CHANGE_GROUP_COLUMNS if column in before_df.columns
        ]
        added, removed = (
            count_changes(before_df, tables.store(name, store), bucket_by).first()
            if is_stale
            else (0, 0)
        )
        rows_before = before_df.count()
        return (
            name,
            is_stale,
            rows_before,
            rows_before + added - removed,
            added,
            removed,
        )

    changes = _run_in_dependency_order(
        spark,
        {name: model for name, model in MAIN_MODELS.items() if model.layout},
        refresh_mart,
    )
    counts_schema = (
        "rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"
    )
    report_df = inline_table(
        spark,
        changes.values(),
        f"table_name string, refreshed boolean, {counts_schema}",
    )
    return store.replace("audit.mart_changes", report_df)


def checked_build(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build and validate all 24 models, stopping each DAG branch at the first model that fails a check.

    Each model is validated after it is built. If an error-level check fails, all downstream models are
    skipped and keep their previous version; warnings are non-blocking. Returns each model's status and
    its row, error and warning counts, and writes the results of the checks that ran to
    ``audit.checked_build``. To validate a table before readers see it, use `publish_checked`.
    """
    tables = TableRegistry(spark, source)
    store = Warehouse(spark, warehouse)
    validations: dict[str, ValidationResult] = {}

    def get_status(name: str) -> str:
        if name not in validations:
            return SKIPPED
        return FAILED if validations[name].errors else OK

    def build_model(name: str) -> tuple:
        model = MAIN_MODELS[name]
        if any(get_status(parent) != OK for parent in model.parents):
            return name, SKIPPED, None, None, None
        if model.layout:
            tables.store(name, store)
        else:
            tables.expose(name)
        validation = validations[name] = validate_model(tables, name)
        return (
            name,
            get_status(name),
            validation.row_count,
            validation.errors,
            validation.warnings,
        )

    build_results = _run_in_dependency_order(spark, MAIN_MODELS, build_model)
    check_results = [
        result
        for name in MAIN_MODELS
        if name in validations
        for result in validations[name].results
    ]
    store.replace(
        "audit.checked_build", inline_table(spark, check_results, REPORT_SCHEMA)
    )
    schema = (
        "model string, status string, row_count bigint, errors bigint, warnings bigint"
    )
    return inline_table(spark, build_results.values(), schema)


def build_compact_models(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    key_list: str | None = None,
) -> DataFrame:
    """Rebuild the compact variant's three dimensions and two fact tables, then validate them.

    `key_list` is the path to a CSV of key indicators with a header row; if omitted, the source's own table
    is used. Failures are non-blocking: they are written to ``audit.compact_checks`` and counted per table
    in the result.
    """
    tables = TableRegistry(spark, source, seeds={"indicadores_clave": key_list})
    store = Warehouse(spark, warehouse)
    row_counts = build_models(COMPACT_MODELS, tables, store)
    check_results = write_report(
        "compact_checks", COMPACT_MODELS, tables, store
    ).collect()
    summary = []
    for name, row_count in row_counts.items():
        validation = ValidationResult(
            row_count, [result for result in check_results if result.model == name]
        )
        summary.append((name, row_count, validation.errors, validation.warnings))
    return inline_table(
        spark,
        summary,
        "table_name string, row_count bigint, errors bigint, warnings bigint",
    )


def build_models(
    models: Mapping[str, Model], tables: TableRegistry, store: Warehouse
) -> dict[str, int]:
    """Build each model as a view or a table, and return the row counts of the tables."""

    def build_model(name: str) -> int | None:
        if models[name].layout:
            return tables.store(name, store).count()
        tables.expose(name)
        return None

    row_counts = _run_in_dependency_order(tables.spark, models, build_model)
    return {
        name: row_count
        for name, row_count in row_counts.items()
        if row_count is not None
    }


def _run_in_dependency_order(
    spark: SparkSession, models: Mapping[str, Model], step: Callable[[str], Result]
) -> dict[str, Result]:
    return run_concurrently(
        spark,
        step,
        models,
        after={name: model.parents for name, model in models.items()},
    )
