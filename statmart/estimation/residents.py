"""Estimate employed residents by municipality and sector, a breakdown that neither census publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.models.economic import filter_all_size_totals
from statmart.operators.raking import rake
from statmart.operators.selection import filter_by_selection
from statmart.operators.sizing import broadcast_if_few_rows
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize


def employment_raking(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    economic_year: int = 2024,
    population_year: int = 2020,
    sweeps: int = 20,
) -> DataFrame:
    """Estimate each municipality's employed residents by sector using iterative proportional fitting.

    The seed matrix holds establishment counts by municipality and sector. Each iteration scales it first to
    the state's jobs per sector (economic census), then to the municipality's employed residents
    (population census). A cell is included only if its seed and both targets are positive.
    """
    tables = TableRegistry(spark, source, warehouse)
    fact = filter_all_size_totals(tables["fct_censo_economico"])
    sector_totals = materialize(
        filter_by_selection(
            fact,
            anio=economic_year,
            nivel_scian="sector",
            nivel_geografico=["entidad", "municipio"],
        )
        .groupBy("cve_ent", "cve_mun", "codigo_sector")
        .agg(F.sum("ue").alias("seed"), F.sum("h001a").alias("column_target"))
    )
    is_state = F.col("cve_mun").isNull()
    seeds = sector_totals.filter(~is_state).drop("column_target")
    column_targets = broadcast_if_few_rows(
        sector_totals.filter(is_state).drop("cve_mun", "seed")
    )
    row_targets = (
        filter_by_selection(tables["int_cp__datos_municipio"], anio=population_year)
        .groupBy("cve_ent", "cve_mun")
        .agg(F.max("pocupada").alias("row_target"))
    )
    cells = seeds.join(column_targets, ["cve_ent", "codigo_sector"]).join(
        row_targets, ["cve_ent", "cve_mun"]
    )
    positive_cells = cells.filter("seed > 0 AND row_target > 0 AND column_target > 0")
    return rake(positive_cells, "cve_ent", "cve_mun", "codigo_sector", sweeps)
