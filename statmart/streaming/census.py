"""Streaming ingestion of economic census rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.concurrency import run_concurrently
from statmart.models.economic import classify_census, clean_census, uncatalogued
from statmart.operators.reshape import union_with_label
from statmart.plans.lineage import CENSUS_LAYOUT, TableRegistry, mart_table_name
from statmart.sources.files import Folder
from statmart.sources.layout import UNPARTITIONED
from statmart.sources.raw import CATALOG_PREFIX, raw_path, stream_raw
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    is_replay,
)

FACT = mart_table_name("fct_censo_economico")
REJECTS = "audit.rejected_census_rows"

# Maps each outcome to its target table, its layout and the transform that filters and projects its rows.
_DESTINATIONS = {
    "accepted": (FACT, CENSUS_LAYOUT, classify_census),
    "rejected": (REJECTS, UNPARTITIONED, uncatalogued),
}


def stream_census_intake(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming census rows to the economic fact table, quarantining those with no catalogued activity.

    Each of the two tables records its last committed batch ID, so a failure between the two appends
    neither loses nor duplicates rows. To extend a fact table built by a batch job, use a landing folder
    with only new files: streaming the source itself raises an error, since the table already has those rows.
    Returns control totals for both tables by year, geographic level and state.
    """
    store = Warehouse(spark, warehouse)
    fact_version = store.current(FACT)
    only_streamed = (
        fact_version is None
        or not fact_version.folders
        or fact_version.progress.get("only_streamed", False)
    )
    if not only_streamed and _is_source_folder(spark, source, landing):
        raise ValueError(
            f"{FACT} was built from the source already; give a landing folder with new files only"
        )
    activities = TableRegistry(spark, source)["stg_ce__actividades"]
    census = clean_census(
        stream_raw(spark, source, "ce_datos", landing, files_per_batch)
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_destination(outcome: str) -> None:
            table, layout, transform = _DESTINATIONS[outcome]
            if not is_replay(store, table, batch_id):
                output_df = transform(batch_df, activities)
                store.append(
                    table,
                    output_df,
                    layout,
                    last_batch=batch_id,
                    only_streamed=only_streamed,
                )

        batch_df.persist()
        try:
            run_concurrently(spark, append_to_destination, _DESTINATIONS)
        finally:
            batch_df.unpersist()

    try:
        process_available_batches(census, store, "census_intake", route_batch)
    finally:
        for table, _, _ in _DESTINATIONS.values():
            store.attach(table)

    group_keys = ["anio", "nivel_geografico", "cve_ent"]
    dfs_by_outcome = {
        outcome: store.read_or_create(
            table, transform(census, activities).schema, layout
        ).select(*group_keys, "ue")
        for outcome, (table, layout, transform) in _DESTINATIONS.items()
    }
    return (
        union_with_label(dfs_by_outcome, "outcome")
        .groupBy("outcome", *group_keys)
        .agg(F.count("*").alias("row_count"), F.sum("ue").alias("ue_total"))
    )


def _is_source_folder(spark: SparkSession, source: str, landing: str | None) -> bool:
    if not landing or source.startswith(CATALOG_PREFIX):
        return not landing
    return Folder(spark, landing).uri == Folder(spark, raw_path(source, "ce_datos")).uri
