"""Data profiles of the raw tables before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.dates import parse_date
from statmart.functions.text import trim
from statmart.operators.profiling import (
    count_rows,
    find_untrimmed_values,
    profile_measures,
)
from statmart.operators.ranking import add_row_numbers
from statmart.operators.reshape import union_with_label
from statmart.operators.selection import filter_by_selection
from statmart.sources.catalog import list_tables, register_raw
from statmart.sources.measures import ECONOMIC_MEASURES, POPULATION_MEASURES
from statmart.sources.raw import read_raw
from statmart.sources.schemas import PUBLISHED_TABLES
from statmart.sources.scratch import materialize


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Register the published source tables in one schema and return the row count of each table in it."""
    schema = register_raw(spark, source, PUBLISHED_TABLES)
    counts = {
        name: count_rows(spark.table(f"{schema}.{name}"))
        for name in list_tables(spark, schema)
    }
    return union_with_label(counts, "table_name")


def state_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """List every distinct state name spelling in the gazette, with its ordinal and frequency."""
    table_names = ("dof_asignaciones", "dof_presupuesto")
    names_df = union_with_label(
        {
            table: read_raw(spark, source, table).select("entidad")
            for table in table_names
        },
        "table_name",
    )
    numbered_df = add_row_numbers(
        count_rows(names_df, ["table_name", "entidad"]), ["entidad"], per=["table_name"]
    )
    return numbered_df.select("table_name", "ordinal", "entidad", "row_count")


def padded_values(spark: SparkSession, source: str) -> DataFrame:
    """Find area and activity codes in the economic census with leading or trailing whitespace."""
    return find_untrimmed_values(
        read_raw(spark, source, "ce_datos"), ["entidad", "municipio", "codigo"]
    )


def blank_key_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count national-level economic census rows for each variant of blank area codes."""
    national_df = filter_by_selection(
        read_raw(spark, source, "ce_datos"), entidad=["", " ", "  "]
    )
    return count_rows(national_df, ["entidad", "municipio"])


def suspect_names(spark: SparkSession, source: str) -> DataFrame:
    """List the budget lines whose state name looks like a footnote, a total or a consolidated figure."""
    state_name = F.col("entidad")
    is_suspect = (
        state_name.contains("*")
        | state_name.contains("Consolidado")
        | (state_name == "TOTAL")
    )
    return (
        read_raw(spark, source, "dof_presupuesto")
        .filter(is_suspect)
        .select("id", state_name, "es_total", "es_consolidado")
    )


def measure_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile all 320 census measures by year to show which are suppressed, missing or out of range."""
    measures_by_table = {"ce_datos": ECONOMIC_MEASURES, "cp_datos": POPULATION_MEASURES}
    profiles = {
        table: profile_measures(
            read_raw(spark, source, table), ["anio"], measures, "indicador"
        )
        for table, measures in measures_by_table.items()
    }
    return union_with_label(profiles, "table_name")


def source_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Report how many days each fund's latest notice lags behind the latest notice overall.

    The current date is not used, so the report changes only when the data does.
    """
    allocations_df = read_raw(spark, source, "dof_asignaciones")
    publication_date = parse_date("fecha_publicacion")
    parsed_df = allocations_df.select(
        "ramo", "anexo", trim("fondo").alias("fondo"), publication_date.alias("date")
    )
    funds_df = parsed_df.groupBy("ramo", "anexo", "fondo").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("date").isNull()).alias("undated_lines"),
        F.max("date").alias("newest_date"),
    )
    funds_df = materialize(funds_df)
    max_date_df = funds_df.agg(F.max("newest_date"))
    return funds_df.withColumn(
        "days_behind", F.datediff(max_date_df.scalar(), "newest_date")
    )
