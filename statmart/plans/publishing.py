"""Write-audit-publish: a new table version is published only if it passes its data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.concurrency import run_concurrently
from statmart.operators.quality import REPORT_SCHEMA
from statmart.plans.checks import validate_model
from statmart.plans.lineage import TableRegistry, mart_table_name
from statmart.sources.seeds import inline_table
from statmart.sources.warehouse import Warehouse

DASHBOARD_FACTS = ("fct_censo_economico", "fct_dof_asignaciones_mensuales")


def publish_checked(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: Sequence[str] = DASHBOARD_FACTS,
) -> DataFrame:
    """Replace each of the given tables only if its new version passes all error-level checks.

    The checks run against the staged files that would be published. A rejection is reported, not
    raised, and readers still see the previous version. The results of every attempt are appended to
    ``audit.<table>_checks``.
    """
    store = Warehouse(spark, warehouse)
    results = run_concurrently(
        spark,
        lambda name: _try_publish(name, TableRegistry(spark, source), store),
        models,
    )
    return inline_table(
        spark,
        results.values(),
        "table_name string, candidate_rows bigint, errors bigint, warnings bigint, published boolean, live_rows bigint",
    )


def _try_publish(name: str, tables: TableRegistry, store: Warehouse) -> tuple:
    staged_version = tables.stage(name, store)
    tables[name] = store.scan(staged_version)
    report = validate_model(tables, name)
    passed = report.errors == 0

    audit_columns = {"checked_at": F.current_timestamp(), "accepted": F.lit(passed)}
    store.append(
        f"audit.{name}_checks",
        inline_table(store.spark, report.results, REPORT_SCHEMA).withColumns(
            audit_columns
        ),
    )
    store.attach(f"audit.{name}_checks")

    if passed:
        store.publish(staged_version)
        live_row_count = report.row_count
    else:
        current_version = store.current(mart_table_name(name))
        live_row_count = store.scan(current_version).count() if current_version else 0
    return (
        name,
        report.row_count,
        report.errors,
        report.warnings,
        passed,
        live_row_count,
    )
