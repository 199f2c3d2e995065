"""Regional statistics that combine the censuses and the allocations.

Economic metrics use the all-sizes rows at a single geographic level and a single industry level to
avoid double-counting establishments.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.geography import municipality_key
from statmart.models import population
from statmart.models.catalogs import with_municipality_name
from statmart.models.economic import filter_all_size_totals
from statmart.operators.hierarchy import get_ancestors
from statmart.operators.joins import as_of_join, lookup_join
from statmart.operators.ranking import get_top_rows
from statmart.operators.reshape import aggregate_and_unpivot, get_measure_columns
from statmart.operators.selection import filter_by_selection
from statmart.operators.sizing import broadcast_if_few_rows
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize


def allocations_per_capita(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Divide each state's yearly allocations by its population from the latest census as of that year."""
    tables = TableRegistry(spark, source, warehouse)
    monthly_df = tables["fct_dof_asignaciones_mensuales"]
    totals_df = monthly_df.groupBy("anio", "cve_ent", "tipo_ramo").agg(
        F.sum("monto").alias("total")
    )
    population_df = (
        tables["int_cp__datos_entidad"]
        .filter(F.col("pobtot").isNotNull())
        .groupBy("cve_ent", F.col("anio").alias("census_year"))
        .agg(F.max("pobtot").alias("population"))
    )
    joined_df = as_of_join(
        totals_df, population_df, by="cve_ent", time="anio", right_time="census_year"
    )
    return joined_df.withColumn("per_capita", F.try_divide("total", "population"))


def municipal_profile(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    economic_year: int = 2024,
    population_year: int = 2020,
) -> DataFrame:
    """Join each catalogued municipality's establishments, employment and value added with its population."""
    tables = TableRegistry(spark, source, warehouse)
    join_key = municipality_key().alias("cvegeo")
    sectors_df = _select_municipal_rows(
        tables, anio=economic_year, nivel_scian="sector"
    )
    economic_df = sectors_df.groupBy(join_key).agg(
        F.sum("ue").alias("establishments"),
        F.sum("h001a").alias("employed"),
        F.sum("a111a").alias("value_added"),
    )
    census_df = filter_by_selection(
        tables["int_cp__datos_municipio"], anio=population_year
    )
    population_df = census_df.groupBy(join_key).agg(F.max("pobtot").alias("population"))
    municipalities_df = tables["dim_municipios"].select(
        "cvegeo", "nombre_entidad", "nombre_municipio"
    )
    density = F.try_divide(1000 * F.col("establishments"), "population")
    profile_df = municipalities_df.join(economic_df, "cvegeo", "left").join(
        population_df, "cvegeo", "left"
    )
    return profile_df.withColumn("establishments_per_1000", density)


def intercensal_growth(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    before: int = 2019,
    after: int = 2024,
) -> DataFrame:
    """Compare establishments and employment between two censuses for every municipality and activity.

    `presence` indicates whether a municipality-activity pair appears in both censuses, is new or is gone.
    """
    measures = ("ue", "h001a")
    municipal_df = _select_municipal_rows(
        TableRegistry(spark, source, warehouse), anio=[before, after]
    )

    def compute_growth_rate(measure: str) -> Column:
        return F.try_divide(
            _sum_for_year(after, measure) - _sum_for_year(before, measure),
            _sum_for_year(before, measure),
        )

    def is_only_in_year(year: int) -> Column:
        return F.bool_and(F.col("anio") == year)

    return municipal_df.groupBy("cve_ent", "cve_mun", "codigo_actividad").agg(
        *(
            _sum_for_year(year, measure).alias(f"{measure}_{year}")
            for measure in measures
            for year in (before, after)
        ),
        *(
            compute_growth_rate(measure).alias(f"{measure}_growth")
            for measure in measures
        ),
        F.when(is_only_in_year(after), "new")
        .when(is_only_in_year(before), "gone")
        .otherwise("both")
        .alias("presence"),
    )


def sector_specialization(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each municipality's location quotients: a sector's local share divided by its overall share.

    Both shares are computed from the municipal rows with establishments, not from the published totals.
    """
    municipal_df = _select_municipal_rows(
        TableRegistry(spark, source, warehouse), nivel_scian="sector"
    )
    local_totals_df = materialize(
        municipal_df.filter(F.col("anio").isNotNull() & (F.col("ue") > 0))
        .groupBy("anio", "cve_ent", "cve_mun", "codigo_sector")
        .agg(F.sum("ue").alias("establishments"))
    )

    def compute_share(*area_keys: str) -> Column:
        """Return a sector's share of establishments per year and area. Each window partition has one row per sector."""
        return F.col("establishments") / F.sum("establishments").over(
            Window.partitionBy("anio", *area_keys)
        )

    sector_totals_df = local_totals_df.groupBy("anio", "codigo_sector").agg(
        F.sum("establishments").alias("establishments")
    )
    overall_shares_df = sector_totals_df.select(
        "anio", "codigo_sector", compute_share().alias("overall_share")
    )
    local_shares_df = local_totals_df.withColumn(
        "local_share", compute_share("cve_ent", "cve_mun")
    )
    quotient = F.col("local_share") / F.col("overall_share")
    joined_df = local_shares_df.join(
        broadcast_if_few_rows(overall_shares_df), ["anio", "codigo_sector"]
    )
    return joined_df.select(
        *local_shares_df.columns, quotient.alias("location_quotient")
    )


def employment_shift_share(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    before: int = 2019,
    after: int = 2024,
) -> DataFrame:
    """Decompose each municipality's employment change between two censuses into three additive effects.

    `national_effect` is the change expected at the growth rate of all municipalities, `mix_effect` is the additional
    change expected if each sector grew at its own national rate, and `local_effect` is the residual.
    A sector absent from a municipality in one census counts as zero employment, so openings and closures go into
    the local effect. A sector whose employment is suppressed in either census is excluded from the sums, so that
    suppression is not mistaken for change, and is counted in `withheld_sectors`. Every municipality with at least
    one sector gets a row.
    """
    municipal_df = _select_municipal_rows(
        TableRegistry(spark, source, warehouse),
        anio=[before, after],
        nivel_scian="sector",
    )

    def sum_employment(year: int) -> Column:
        return F.when(
            F.bool_or(F.col("anio") == year), _sum_for_year(year, "h001a")
        ).otherwise(0.0)

    is_suppressed = sum_employment(before).isNull() | sum_employment(after).isNull()
    employment_df = materialize(
        municipal_df.groupBy("cve_ent", "cve_mun", "codigo_sector").agg(
            F.when(is_suppressed, 0.0)
            .otherwise(sum_employment(before))
            .alias("before"),
            F.when(is_suppressed, 0.0).otherwise(sum_employment(after)).alias("after"),
            is_suppressed.alias("withheld"),
        )
    )
    jobs_before = F.sum("before")
    jobs_after = F.sum("after")
    growth_factor = F.coalesce(F.try_divide(jobs_after, jobs_before), F.lit(1.0))
    sector_growth_df = employment_df.groupBy("codigo_sector").agg(
        growth_factor.alias("sector_growth")
    )
    expected_at_national_rate = F.sum(F.col("before") * F.col("national_growth"))
    expected_at_sector_rates = F.sum(F.col("before") * F.col("sector_growth"))
    return (
        employment_df.join(broadcast_if_few_rows(sector_growth_df), "codigo_sector")
        .withColumn("national_growth", employment_df.agg(growth_factor).scalar())
        .groupBy("cve_ent", "cve_mun")
        .agg(
            jobs_before.alias("jobs_before"),
            jobs_after.alias("jobs_after"),
            (expected_at_national_rate - jobs_before).alias("national_effect"),
            (expected_at_sector_rates - expected_at_national_rate).alias("mix_effect"),
            (jobs_after - expected_at_sector_rates).alias("local_effect"),
            F.count_if("withheld").alias("withheld_sectors"),
        )
    )


def top_municipalities_by_indicator(
    spark: SparkSession, source: str, warehouse: str | None = None, limit: int = 5
) -> DataFrame:
    """Find each state's top municipalities for every population indicator and census year.

    Duplicate rows for a municipality are reduced to their maximum value. Deduplication happens
    before unpivoting, and municipality names are joined only to the top-ranked rows.
    """
    tables = TableRegistry(spark, source, warehouse)
    totals_df = tables["int_cp__datos_municipio"]
    measures = get_measure_columns(totals_df, population.IDENTIFIERS)
    unpivoted_df = aggregate_and_unpivot(
        totals_df, ["anio", "cve_ent", "cve_mun"], measures, "max", "indicador", "valor"
    )
    top_df = get_top_rows(
        unpivoted_df, ["-valor", "cve_mun"], limit, per=["indicador", "cve_ent", "anio"]
    )
    labelled_df = with_municipality_name(top_df, tables["dim_municipios"])
    return labelled_df.select(
        "anio",
        "cve_ent",
        "indicador",
        "ordinal",
        "cve_mun",
        "nombre_municipio",
        "valor",
    )


def industry_rollup(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up municipal class-level measures to every ancestor activity, per state and year.

    The result is independent of the published totals. Classes are pre-aggregated by state before the
    join fans them out to their ancestors.
    """
    tables = TableRegistry(spark, source, warehouse)
    hierarchy_df = tables["dim_scian"]
    class_totals_df = (
        _select_municipal_rows(tables, nivel_scian="clase")
        .groupBy("anio", "cve_ent", F.col("codigo_actividad").alias("member"))
        .agg(F.sum("ue").alias("ue"), F.sum("h001a").alias("h001a"))
    )
    with_ancestors_df = class_totals_df.join(
        get_ancestors(hierarchy_df, "codigo", "codigo_padre"), "member"
    )
    return (
        lookup_join(
            with_ancestors_df, hierarchy_df, {"codigo": "ancestor"}, ["codigo", "nivel"]
        )
        .groupBy("anio", "cve_ent", "codigo", "nivel")
        .agg(
            F.count("*").alias("class_count"),
            F.sum("ue").alias("ue_total"),
            F.sum("h001a").alias("h001a_total"),
        )
    )


def _select_municipal_rows(tables: TableRegistry, **selection: Any) -> DataFrame:
    return filter_by_selection(
        filter_all_size_totals(tables["fct_censo_economico"]),
        nivel_geografico="municipio",
        **selection,
    )


def _sum_for_year(year: int, measure: str) -> Column:
    return F.sum(F.when(F.col("anio") == year, F.col(measure)))
