"""User-defined charts over either dashboard's dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.dashboards import allocations
from statmart.dashboards.economic_data import EconomicDashboard
from statmart.functions.aggregates import Aggregate
from statmart.operators.selection import Selection, filter_by_selection, selected_values
from statmart.plans.lineage import TableRegistry

ECONOMIC_DATASET = "ce_switchboard"
MUNICIPAL_SECTORS: Selection = {
    "nivel_geografico": "municipio",
    "nivel_scian": "1. Sector",
}
SUMMARY_METRICS = (
    ("valor", "sum", "total"),
    ("valor", "avg", "mean_value"),
    ("valor", "min", "min_value"),
    ("valor", "max", "max_value"),
    ("valor", "count", "value_count"),
    ("nombre_municipio", "count_distinct", "municipality_names"),
)


def custom_chart(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    dataset: str = ECONOMIC_DATASET,
    selection: Selection | None = None,
    group_by: Sequence[str] = ("anio", "codigo_sector", "indicador"),
    metrics: Sequence[Sequence[str]] = SUMMARY_METRICS,
) -> DataFrame:
    """Compute a custom chart from a dataset, filters on any of its columns, grouping columns and metrics.

    `dataset` is ``ce_switchboard`` or ``fct_dof_asignaciones_mensuales``. Without a `selection`, the former is
    filtered to the municipality and sector levels to avoid double counting. Each metric consists of a column, an
    aggregate (sum, avg, min, max, count or count_distinct) and an alias. There is no row limit. Without grouping
    columns, the result is a single row.
    """
    tables = TableRegistry(spark, source, warehouse)
    if dataset == ECONOMIC_DATASET:
        selection = MUNICIPAL_SECTORS if selection is None else selection
        dashboard = EconomicDashboard(tables)
        selected_indicators = selected_values(selection.get("indicador", ()))
        df = dashboard.dataset(
            [name for name in dashboard.measures if name in selected_indicators]
        )
    elif dataset == allocations.FACT_TABLE:
        df = tables[dataset]
    else:
        raise ValueError(
            f"no dataset {dataset!r}; the datasets are {[ECONOMIC_DATASET, allocations.FACT_TABLE]}"
        )
    return (
        filter_by_selection(df, **(selection or {}))
        .groupBy(*group_by)
        .agg(*(_build_metric(*metric) for metric in metrics))
    )


def _build_metric(column: str, aggregate: str, alias: str) -> Column:
    if aggregate.lower() == "count_distinct":
        return F.count_distinct(column).alias(alias)
    return Aggregate.named(aggregate).of(column).alias(alias)
