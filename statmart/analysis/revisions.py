"""Revisions and gaps across successive data deliveries.

The fact tables keep every version of a census record or allocation line, and the dashboards sum them
all. These jobs show where that affects the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns
from statmart.models import allocations, economic
from statmart.operators.reshape import explode_named_array
from statmart.plans.lineage import TableRegistry
from statmart.sources.measures import ECONOMIC_MEASURES
from statmart.sources.scratch import materialize


def census_revisions(spark: SparkSession, source: str) -> DataFrame:
    """List each economic measure that differs between the first and last version of a census record.

    A change from or to null counts as a difference. Rows with an unknown year, area or activity have an
    incomplete key and are excluded; a blank activity, meaning the total of all activities, is valid. Duplicates
    are found from the key columns alone, and only their first and last rows are fetched with all measures.
    """
    valid_df = TableRegistry(spark, source)["ce_datos"].dropna(
        subset=["anio", "codigo"]
    )
    census_df = economic.clean_census(valid_df).dropna(subset="nivel_geografico")
    duplicate_keys_df = (
        census_df.groupBy(*economic.GRAIN)
        .agg(F.min("id_fuente").alias("first_id"), F.max("id_fuente").alias("last_id"))
        .filter("first_id < last_id")
    )
    first_last_ids_df = materialize(duplicate_keys_df.select("first_id", "last_id"))
    first_last_ids_df = first_last_ids_df.withColumn(
        "id_fuente", F.explode(F.array("first_id", "last_id"))
    )
    versions_df = census_df.select(
        "id_fuente", *economic.GRAIN, pack_columns(ECONOMIC_MEASURES).alias("values")
    )

    group_keys = [*economic.GRAIN, "first_id", "last_id"]
    changes = F.zip_with(
        F.min_by("values", "id_fuente"),
        F.max_by("values", "id_fuente"),
        lambda old, new: F.when(
            ~old.eqNullSafe(new),
            F.struct(old.alias("old_value"), new.alias("new_value")),
        ),
    )
    changes_df = (
        versions_df.join(first_last_ids_df, "id_fuente")
        .groupBy(*group_keys)
        .agg(changes.alias("change"))
    )
    return explode_named_array(
        changes_df, "change", ECONOMIC_MEASURES, "indicador"
    ).select(*group_keys, "indicador", "change.*")


def allocation_corrections(spark: SparkSession, source: str) -> DataFrame:
    """List allocations published more than once, with the first amount, the current amount and the excess.

    The first line is the earliest published and the current line is the latest published; load order breaks
    ties. An undated line is never chosen as either unless all lines are undated.
    `excess` is how much the sum of all lines, as held in the fact tables, overstates the current annual amount.
    """
    allocations_df = allocations.select_dated_lines(
        TableRegistry(spark, source)["int_dof__asignaciones"]
    )
    publication_order = F.struct("published_on", "id_fuente")
    current_amount = F.max_by("anual", publication_order)
    summary_df = allocations_df.groupBy(*allocations.GRAIN).agg(
        F.count("*").alias("line_count"),
        F.min_by("anual", F.struct(F.isnull("published_on"), publication_order)).alias(
            "first_amount"
        ),
        current_amount.alias("current_amount"),
        (F.sum("anual") - F.zeroifnull(current_amount)).alias("excess"),
    )
    return summary_df.filter(F.col("line_count") > 1)


def allocation_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List states that received a fund in one year but have no valid line in its notices for the next year.

    This usually indicates a misspelled name or a notice that was not loaded. Discontinued funds are not listed.
    """
    allocations_df = TableRegistry(spark, source)["int_dof__asignaciones"].filter(
        F.col("anio").isNotNull()
    )
    # Each collected set is bounded by the states in the alias list, and each window partition has one row per year.
    yearly_states_df = allocations_df.groupBy("anio", *allocations.FUND_KEY).agg(
        F.collect_set("cve_ent").alias("states")
    )
    fund_window = Window.partitionBy(*allocations.FUND_KEY).orderBy("anio")
    prior_year_states = F.when(
        F.lag("anio").over(fund_window) + 1 == F.col("anio"),
        F.lag("states").over(fund_window),
    )
    gaps_df = yearly_states_df.withColumn(
        "missing", F.array_except(prior_year_states, "states")
    )
    return gaps_df.select(
        "anio", *allocations.FUND_KEY, F.explode("missing").alias("cve_ent")
    )
