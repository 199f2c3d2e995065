"""Audits of rows dropped from the fact tables, and reconciliation of published totals with their components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import row_sum
from statmart.functions.geography import POPULATION_LEVELS
from statmart.functions.keys import label_codes
from statmart.functions.text import blank_to_null
from statmart.models.allocations import FUND_KEY, is_state_line, with_state_code
from statmart.models.economic import uncatalogued
from statmart.models.population import AREA_CODES
from statmart.operators.hierarchy import reconcile_totals
from statmart.operators.joins import lookup_join, fuzzy_join
from statmart.operators.profiling import count_rows
from statmart.operators.reshape import union_with_label
from statmart.operators.sizing import broadcast_if_small
from statmart.plans.lineage import TableRegistry
from statmart.sources.measures import MONTHS
from statmart.sources.warehouse import Warehouse


def dropped_rows_audit(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List every raw row dropped from the economic and allocation fact tables, with the reason.

    Dropped rows and fact rows together account for all raw rows. The result overwrites ``audit.dropped_rows``.
    """
    tables = TableRegistry(spark, source)
    census_df = tables["ce_datos"].select(
        "id", "codigo", blank_to_null("codigo").alias("codigo_actividad")
    )
    census_reason = F.when(F.col("codigo_actividad").isNull(), "no_activity").otherwise(
        "uncatalogued_activity"
    )
    unmatched_df = uncatalogued(census_df, tables["stg_ce__actividades"])
    census_audit_df = unmatched_df.select(
        "id", census_reason.alias("reason"), F.col("codigo").alias("raw_value")
    )

    allocation_reason = (
        F.when(F.col("es_total"), "total")
        .when(F.col("es_consolidado"), "consolidated")
        .when(is_state_line().isNull(), "null_flag")
        .when(F.col("cve_ent").isNull(), "unresolved_state")
    )
    allocations_df = with_state_code(
        tables["dof_asignaciones"], tables["alias_entidades"]
    )
    allocation_audit_df = allocations_df.select(
        "id", allocation_reason.alias("reason"), F.col("entidad").alias("raw_value")
    )

    dropped_df = union_with_label(
        {
            "ce_datos": census_audit_df,
            "dof_asignaciones": allocation_audit_df.dropna(subset="reason"),
        },
        "table_name",
    )
    return Warehouse(spark, warehouse).replace("audit.dropped_rows", dropped_df)


def state_name_suggestions(
    spark: SparkSession, source: str, max_distance: int = 3
) -> DataFrame:
    """Fuzzy-match each unresolved state name to its closest alias, to help extend the alias list."""
    tables = TableRegistry(spark, source)
    name_column = "entidad_normalizada"
    unresolved_df = tables["stg_dof__asignaciones"].filter(
        is_state_line()
        & F.col("cve_ent").isNull()
        & F.col("entidad_original").isNotNull()
    )
    aliases_df = tables["alias_entidades"].select(
        F.col("nombre_normalizado").alias("suggestion"), "cve_ent"
    )
    return fuzzy_join(
        count_rows(unresolved_df, [name_column]),
        name_column,
        aliases_df,
        "suggestion",
        max_distance,
    )


def reconcile_industry_totals(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each activity's published establishment count with the sum over its child activities."""
    tables = TableRegistry(spark, source, warehouse)
    hierarchy_df = tables["dim_scian"]
    group_keys = ["anio", "nivel_geografico", "cve_ent", "cve_mun", "id_estrato"]
    fact_df = tables["fct_censo_economico"].select(
        *group_keys, "codigo_actividad", "ue"
    )
    parent_code = F.col("codigo_padre")
    fact_df = lookup_join(
        fact_df,
        broadcast_if_small(hierarchy_df),
        {"codigo": "codigo_actividad"},
        [parent_code.alias("above")],
    )
    # Most activities are leaf nodes, so their own totals do not need to be shuffled.
    parents_df = broadcast_if_small(hierarchy_df.select(parent_code).distinct())
    fact_df = lookup_join(
        fact_df,
        parents_df,
        {"codigo_padre": "codigo_actividad"},
        [parent_code.alias("as_parent")],
    )

    def build_parent_key(code_column: str) -> Column:
        return F.when(
            F.col(code_column).isNotNull(),
            F.struct(*group_keys, F.col(code_column).alias("codigo_padre")),
        )

    return reconcile_totals(
        fact_df, build_parent_key("as_parent"), build_parent_key("above"), "ue"
    )


def reconcile_population_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare each area's published population with the sum over its direct child areas."""
    depth_by_level = {level: depth for depth, level in enumerate(POPULATION_LEVELS)}
    code_columns = AREA_CODES[:-1]
    census_df = TableRegistry(spark, source)["stg_cp__datos"]
    areas_df = census_df.select(
        "anio",
        *code_columns,
        "pobtot",
        label_codes("nivel_geografico", depth_by_level).alias("depth"),
    )

    def build_area_key(depth: Column) -> Column:
        level = F.lit(list(POPULATION_LEVELS))[depth].alias("nivel_geografico")
        area_codes = [
            F.when(depth > index, F.col(name)).alias(name)
            for index, name in enumerate(code_columns)
        ]
        return F.when(
            depth.between(0, len(code_columns)), F.struct("anio", level, *area_codes)
        )

    return reconcile_totals(
        areas_df,
        build_area_key(F.col("depth")),
        build_area_key(F.col("depth") - 1),
        "pobtot",
    )


def reconcile_allocation_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare each fund's published total with the amounts loaded into the fact or dropped for unresolved names."""
    annual_amount = F.col("anual")
    state_code = F.col("cve_ent")
    is_accepted = is_state_line() & state_code.isNotNull()
    is_unresolved = is_state_line() & state_code.isNull()
    totals_df = (
        TableRegistry(spark, source)["stg_dof__asignaciones"]
        .groupBy("anio", *FUND_KEY)
        .agg(
            F.sum(F.when(F.col("es_total"), annual_amount)).alias("printed_total"),
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_distinct(F.when(is_accepted, state_code)).alias("accepted_states"),
            F.sum(F.when(is_accepted, annual_amount)).alias("accepted_total"),
            F.sum(F.when(is_accepted, row_sum(MONTHS))).alias("monthly_total"),
            F.sum(F.when(is_unresolved, annual_amount)).alias("unresolved_total"),
        )
    )
    return totals_df.withColumn(
        "difference", F.col("printed_total") - F.col("accepted_total")
    )
