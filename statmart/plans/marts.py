"""Jobs that rebuild one dimension or fact table from the raw tables.

Each replaces its table in the `mart` schema of `warehouse` and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmart.plans.lineage import TableRegistry
from statmart.sources.warehouse import Warehouse


def dim_entidades(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the conformed state dimension shared by both censuses and the allocations."""
    return _rebuild("dim_entidades", spark, source, warehouse)


def dim_municipios(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the municipality dimension that links the two censuses."""
    return _rebuild("dim_municipios", spark, source, warehouse)


def dim_estratos(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the firm-size band dimension."""
    return _rebuild("dim_estratos", spark, source, warehouse)


def dim_scian(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the five-level industry dimension, with parent and sector for drill-down."""
    return _rebuild("dim_scian", spark, source, warehouse)


def dim_ce_indicadores(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the economic indicator dimension: latest description, short label, unit and key-indicator flag."""
    return _rebuild("dim_ce_indicadores", spark, source, warehouse)


def dim_cp_indicadores(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the population indicator dimension from the latest dictionary entry per indicator."""
    return _rebuild("dim_cp_indicadores", spark, source, warehouse)


def dim_fondos_federales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the federal fund dimension from the valid gazette lines."""
    return _rebuild("dim_fondos_federales", spark, source, warehouse)


def fct_censo_economico(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the wide economic fact table, partitioned and sorted for filters on year, levels, state and sector."""
    return _rebuild("fct_censo_economico", spark, source, warehouse)


def fct_censo_poblacion_entidad(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the long-format state population fact table, sorted for filters on indicator."""
    return _rebuild("fct_censo_poblacion_entidad", spark, source, warehouse)


def fct_censo_poblacion_municipio(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the long-format municipal population fact table, sorted for filters on indicator."""
    return _rebuild("fct_censo_poblacion_municipio", spark, source, warehouse)


def fct_asignaciones_federales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the wide allocations fact table from the gazette lines that belong to a state."""
    return _rebuild("fct_asignaciones_federales", spark, source, warehouse)


def fct_dof_asignaciones_mensuales(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the monthly allocations fact table, sorted by year, state, budget branch and month."""
    return _rebuild("fct_dof_asignaciones_mensuales", spark, source, warehouse)


def dim_actividades_economicas(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the compact variant's three-level industry dimension."""
    return _rebuild("dim_actividades_economicas", spark, source, warehouse)


def dim_ce_indicadores_seeded(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    key_list: str | None = None,
) -> DataFrame:
    """Rebuild the compact variant's indicator dimension, flagging the key indicators listed in a seed.

    `key_list` is the path to a seed CSV with a header row; if omitted, the source's seed table is used.
    """
    tables = TableRegistry(spark, source, seeds={"indicadores_clave": key_list})
    return tables.store("dim_ce_indicadores_seeded", Warehouse(spark, warehouse))


def fct_censo_economico_compact(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the compact economic fact table: ten measures for all firm sizes combined."""
    return _rebuild("fct_censo_economico_compact", spark, source, warehouse)


def fct_presupuesto_mensual(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the compact monthly budget fact table, sorted by year, state, budget branch and month."""
    tables = TableRegistry(spark, source)
    tables.expose("stg_dof__presupuesto")
    tables.expose("int_dof__presupuesto")
    return tables.store("fct_presupuesto_mensual", Warehouse(spark, warehouse))


def _rebuild(
    name: str, spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    return TableRegistry(spark, source).store(name, Warehouse(spark, warehouse))
