"""Short reports on the compact marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators.joins import lookup_join
from statmart.operators.ranking import add_row_numbers_bounded, get_top_rows
from statmart.operators.selection import filter_by_selection
from statmart.plans.lineage import TableRegistry


def value_added_by_sector(
    spark: SparkSession, source: str, warehouse: str | None = None, year: int = 2024
) -> DataFrame:
    """Rank all catalogued sectors with national-level data by value added."""
    tables = TableRegistry(spark, source, warehouse)
    national_df = filter_by_selection(
        tables["fct_censo_economico_compact"],
        anio=year,
        nivel_geografico="nacional",
        nivel_scian="sector",
    )
    sectors_df = national_df.groupBy("codigo_actividad", "nivel_scian").agg(
        F.sum("a111a").alias("valor_agregado_total")
    )
    labelled_df = lookup_join(
        sectors_df,
        tables["dim_actividades_economicas"],
        {"codigo": "codigo_actividad"},
        ["descripcion"],
    )
    report_df = labelled_df.select(
        "codigo_actividad", "descripcion", "nivel_scian", "valor_agregado_total"
    )
    return add_row_numbers_bounded(
        report_df, ["-valor_agregado_total", "codigo_actividad"]
    )


def state_monthly_budget(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    state: str = "Jalisco",
    year: int = 2024,
    limit: int = 15,
) -> DataFrame:
    """Return the first `limit` monthly budget rows for a state and year, unaggregated and sorted by fund and month."""
    budget_df = TableRegistry(spark, source, warehouse)["fct_presupuesto_mensual"]
    amounts_df = filter_by_selection(budget_df, nombre_entidad=state, anio=year).select(
        "fondo", "mes_nombre", "mes_numero", "monto"
    )
    return get_top_rows(amounts_df, ["fondo", "mes_numero", "monto"], limit)


def key_indicator_listing(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List the data dictionary's indicators with label and unit, key indicators first and then by name."""
    indicators_df = TableRegistry(spark, source, warehouse)["dim_ce_indicadores_seeded"]
    report_df = indicators_df.select(
        "nombre_columna", "descripcion_corta", "unidad", "es_indicador_clave"
    )
    return add_row_numbers_bounded(report_df, ["-es_indicador_clave", "nombre_columna"])
