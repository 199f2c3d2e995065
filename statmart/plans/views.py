"""Jobs that expose a staging or intermediate model as a temporary view. Nothing is written to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmart.operators.reshape import union_with_label
from statmart.plans.lineage import TableRegistry

DICTIONARIES = {"ce": "stg_ce__diccionarios", "cp": "stg_cp__diccionarios"}


def stg_ce__datos(spark: SparkSession, source: str) -> DataFrame:
    """Expose the economic census with cleaned codes and each row's geographic level."""
    return TableRegistry(spark, source).expose("stg_ce__datos")


def stg_ce__datos_compact(spark: SparkSession, source: str) -> DataFrame:
    """Expose the economic census rows for all firm sizes combined, with the compact variant's ten measures."""
    return TableRegistry(spark, source).expose("stg_ce__datos_compact")


def stg_ce__entidades_municipios(spark: SparkSession, source: str) -> DataFrame:
    """Expose the state and municipality catalog with whitespace trimmed."""
    return TableRegistry(spark, source).expose("stg_ce__entidades_municipios")


def stg_cp__datos(spark: SparkSession, source: str) -> DataFrame:
    """Expose the population census with cleaned codes and each row's geographic level."""
    return TableRegistry(spark, source).expose("stg_cp__datos")


def stg_dictionaries(spark: SparkSession, source: str) -> DataFrame:
    """Expose every edition of both data dictionaries, excluding non-measure entries."""
    tables = TableRegistry(spark, source)
    return union_with_label(
        {census: tables.expose(name) for census, name in DICTIONARIES.items()}, "census"
    )


def stg_dof__asignaciones(spark: SparkSession, source: str) -> DataFrame:
    """Expose every gazette line with its raw state name normalized and, if possible, resolved to a state code."""
    return TableRegistry(spark, source).expose("stg_dof__asignaciones")


def stg_dof__presupuesto(spark: SparkSession, source: str) -> DataFrame:
    """Expose every budget line, resolving the names of the compact variant's five states."""
    return TableRegistry(spark, source).expose("stg_dof__presupuesto")


def int_ce__datos(spark: SparkSession, source: str) -> DataFrame:
    """Expose the economic census rows that match the activity catalog, with their key and industry hierarchy."""
    return TableRegistry(spark, source).expose("int_ce__datos")


def int_ce__datos_compact(spark: SparkSession, source: str) -> DataFrame:
    """Expose the compact economic fact's rows: all firm sizes combined, keyed and matched to the activity catalog."""
    return TableRegistry(spark, source).expose("int_ce__datos_compact")


def int_cp__datos_entidad(spark: SparkSession, source: str) -> DataFrame:
    """Expose the population census's published state totals, keyed by year and state."""
    return TableRegistry(spark, source).expose("int_cp__datos_entidad")


def int_cp__datos_municipio(spark: SparkSession, source: str) -> DataFrame:
    """Expose the population census's published municipal totals, keyed by year and municipality."""
    return TableRegistry(spark, source).expose("int_cp__datos_municipio")


def int_dof__asignaciones(spark: SparkSession, source: str) -> DataFrame:
    """Expose the gazette lines that belong to a state, with their key and source notice."""
    return TableRegistry(spark, source).expose("int_dof__asignaciones")


def int_dof__presupuesto(spark: SparkSession, source: str) -> DataFrame:
    """Expose the budget lines that belong to one of the compact variant's states, with their key."""
    return TableRegistry(spark, source).expose("int_dof__presupuesto")
