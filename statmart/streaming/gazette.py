"""Streaming aggregations of gazette lines. Late-arriving data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.models.allocations import GRAIN, unpivot_months, select_dated_lines
from statmart.plans.lineage import TableRegistry, mart_table_name
from statmart.sources.raw import stream_raw
from statmart.sources.warehouse import Warehouse
from statmart.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    deduplicate_stream,
    is_replay,
    large_state_settings,
    small_state_settings,
)

MONTHLY_TOTALS = mart_table_name("monthly_allocation_totals")
PUBLICATION_TOTALS = mart_table_name("publication_month_totals")


def stream_monthly_allocations(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running allocation totals by year, state, branch and month as gazette lines arrive.

    Reloads and corrections are all counted. The totals are kept in streaming state, which does not
    grow with the number of lines, and each micro-batch overwrites the stored table with them.
    """
    store = Warehouse(spark, warehouse)
    group_keys = ["anio", "cve_ent", "ramo"]
    totals = (
        unpivot_months(
            _stream_valid_lines(spark, source, landing, files_per_batch), group_keys
        )
        .groupBy(*group_keys, "mes_numero")
        .agg(F.count("*").alias("amount_count"), F.sum("monto").alias("total"))
    )

    def overwrite_totals(batch_df: DataFrame, batch_id: int) -> None:
        store.replace(MONTHLY_TOTALS, batch_df, last_batch=batch_id)

    process_available_batches(
        totals,
        store,
        "monthly_allocations",
        overwrite_totals,
        "complete",
        small_state_settings(spark),
    )
    return store.read_or_create(MONTHLY_TOTALS, totals.schema)


def stream_publication_months(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running totals of announced amounts by publication month and branch as gazette lines arrive.

    Lines with the same key, date and annual amount are reloads of one notice and are deduplicated, however
    far apart they arrive. Undated lines are excluded. Each micro-batch adds its new lines to the stored totals.
    """
    store = Warehouse(spark, warehouse)
    dated_lines = select_dated_lines(
        _stream_valid_lines(spark, source, landing, files_per_batch)
    ).dropna(subset="published_on")
    # Add zero to normalize -0.0 to 0.0; the state store would treat them as different keys.
    dated_lines = dated_lines.withColumn("anual", F.col("anual") + 0.0)
    announcements = deduplicate_stream(
        dated_lines, [*GRAIN, "published_on", "anual"], "id_fuente"
    ).select(
        F.trunc("published_on", "month").alias("month_start"),
        "ramo",
        F.lit(1).cast("long").alias("line_count"),
        F.col("anual").alias("total"),
    )

    def read_totals() -> DataFrame:
        return store.read_or_create(PUBLICATION_TOTALS, announcements.schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_replay(store, PUBLICATION_TOTALS, batch_id):
            # The state store commits only if the whole batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        totals = (
            batch_df.unionByName(read_totals())
            .groupBy("month_start", "ramo")
            .agg(F.sum("line_count").alias("line_count"), F.sum("total").alias("total"))
        )
        store.replace(PUBLICATION_TOTALS, totals, last_batch=batch_id)

    process_available_batches(
        announcements,
        store,
        "publication_months",
        merge_batch,
        "append",
        large_state_settings(spark),
    )
    return read_totals()


def _stream_valid_lines(
    spark: SparkSession, source: str, landing: str | None, files_per_batch: int
) -> DataFrame:
    tables = TableRegistry(spark, source)
    tables["dof_asignaciones"] = stream_raw(
        spark, source, "dof_asignaciones", landing, files_per_batch
    )
    return tables["int_dof__asignaciones"]
