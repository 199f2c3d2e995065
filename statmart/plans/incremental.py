"""Incremental jobs that update a stored table without a full rebuild. Each is idempotent and resumable."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.models.allocations import get_latest_lines, select_dated_lines
from statmart.operators.history import merge_scd2
from statmart.operators.reshape import union_with_label
from statmart.plans.lineage import CENSUS_LAYOUT, TableRegistry, mart_table_name
from statmart.plans.views import DICTIONARIES
from statmart.sources.layout import Layout
from statmart.sources.warehouse import Warehouse

CENSUS_FACT = mart_table_name("fct_censo_economico")
CURRENT_ALLOCATIONS = mart_table_name("current_allocations")
DICTIONARY_HISTORY = mart_table_name("dictionary_history")

_BY_YEAR = Layout(("anio",))


def load_census_by_year(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    years: Sequence[int | None] | None = None,
) -> DataFrame:
    """Add or overwrite year partitions of the economic fact table, leaving other partitions untouched.

    `years` defaults to every year in the source; None in the list selects rows with a null year.
    Each year is published separately. Returns control totals for the whole table by year,
    geographic level and SCIAN level.
    """
    tables = TableRegistry(spark, source)
    store = Warehouse(spark, warehouse)
    fact_df = tables["int_ce__datos"]
    for year in get_distinct_years(tables["ce_datos"]) if years is None else years:
        store.replace_partitions(
            CENSUS_FACT, fact_df.filter(_in_years([year])), CENSUS_LAYOUT, [year]
        )
    stored_df = store.read_or_create(CENSUS_FACT, fact_df.schema, CENSUS_LAYOUT)
    return stored_df.groupBy("anio", "nivel_geografico", "nivel_scian").agg(
        F.count("*").alias("row_count"),
        F.sum("ue").alias("ue_total"),
        F.sum("a111a").alias("a111a_total"),
    )


def upsert_allocations(
    spark: SparkSession, source: str, warehouse: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the gazette lines loaded since the last run into the current allocations table.

    The highest applied id is the high-water mark. Lines above it are split into up to `batches` id
    ranges of similar row count, and each batch is committed together with its progress metadata.
    Returns the table, which holds the latest published line per year, fund and state.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    tables = TableRegistry(spark, source)
    store = Warehouse(spark, warehouse)
    raw_df = tables["dof_asignaciones"]
    applied_batches = get_applied_batches(store)
    pending_df = (
        raw_df.filter(F.col("id") > max(last_id for _, last_id in applied_batches))
        if applied_batches
        else raw_df
    )
    for first_id, last_id in split_id_ranges(pending_df, batches):
        merge_batch(tables, store, first_id, last_id)
    return store.read_or_create(
        CURRENT_ALLOCATIONS,
        select_dated_lines(tables["int_dof__asignaciones"]).schema,
        _BY_YEAR,
    )


def get_applied_batches(store: Warehouse) -> list[list[int]]:
    """Return the first and last id of each batch already merged into the current allocations."""
    return store.progress(CURRENT_ALLOCATIONS).get("batches", [])


def merge_batch(
    tables: TableRegistry, store: Warehouse, first_id: int, last_id: int
) -> None:
    """Merge the gazette lines from `first_id` to `last_id` inclusive, rewriting only the affected year partitions.

    A batch that was already applied is skipped. Deduplication does not depend on arrival order,
    so overlapping batches are also safe.
    """
    applied_batches = get_applied_batches(store)
    if [first_id, last_id] in applied_batches:
        return
    years = get_distinct_years(
        tables["dof_asignaciones"].filter(F.col("id").between(first_id, last_id))
    )
    candidates_df = select_dated_lines(tables["int_dof__asignaciones"]).filter(
        F.col("id_fuente").between(first_id, last_id)
    )
    if current_version := store.current(CURRENT_ALLOCATIONS):
        candidates_df = candidates_df.unionByName(
            store.scan(current_version).filter(_in_years(years))
        )
    store.replace_partitions(
        CURRENT_ALLOCATIONS,
        get_latest_lines(candidates_df),
        _BY_YEAR,
        years,
        batches=[*applied_batches, [first_id, last_id]],
    )


def dictionary_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of indicator descriptions, with validity ranges in census years.

    Dictionary editions are merged year by year, starting by reprocessing the latest applied year.
    A late-arriving edition from before that year cannot be merged incrementally and triggers a full
    rebuild, which requires the source to still contain all previously applied editions.
    """
    tables = TableRegistry(spark, source)
    store = Warehouse(spark, warehouse)
    keys = ["census", "nombre_columna"]
    entries_df = union_with_label(
        {census: tables[name] for census, name in DICTIONARIES.items()}, "census"
    ).dropna(subset="anio")
    descriptions_df = entries_df.groupBy(*keys, F.col("anio").alias("valid_from")).agg(
        F.min("descripcion").alias("descripcion")
    )

    source_editions = set(
        map(tuple, entries_df.select("anio", "census").distinct().collect())
    )
    applied_editions = _get_reusable_editions(store, source_editions)
    latest_applied_year = max(applied_editions)[0] if applied_editions else -math.inf
    for year in sorted(
        {year for year, _ in source_editions if year >= latest_applied_year}
    ):
        history_df = store.read(DICTIONARY_HISTORY) if applied_editions else None
        merged_df = merge_scd2(
            history_df,
            descriptions_df.filter(F.col("valid_from") == year),
            keys,
            "descripcion",
        )
        applied_editions |= {
            edition for edition in source_editions if edition[0] == year
        }
        store.replace(DICTIONARY_HISTORY, merged_df, editions=sorted(applied_editions))
    return store.read_or_create(
        DICTIONARY_HISTORY,
        merge_scd2(None, descriptions_df, keys, "descripcion").schema,
    )


def get_distinct_years(df: DataFrame) -> list[int | None]:
    """Return the distinct years in ascending order, with None last. Each corresponds to one stored partition."""
    years = [row.anio for row in df.select("anio").distinct().collect()]
    return sorted(years, key=lambda year: (year is None, year))


def split_id_ranges(df: DataFrame, count: int) -> list[tuple[int, int]]:
    """Split the ids into at most `count` contiguous, inclusive ranges with roughly equal row counts."""
    quantiles = [i / count for i in range(1, count + 1)]
    min_id, boundaries, max_id = df.agg(
        F.min("id"), F.percentile_approx("id", quantiles), F.max("id")
    ).first()
    if min_id is None:
        return []
    upper_bounds = sorted(
        {max_id, *(bound for bound in boundaries[:-1] if min_id <= bound < max_id)}
    )
    return list(zip([min_id, *(bound + 1 for bound in upper_bounds)], upper_bounds))


def _get_reusable_editions(
    store: Warehouse, source_editions: set[tuple[int, str]]
) -> set[tuple[int, str]]:
    """Return the (year, census) editions already applied, or an empty set if the history must be rebuilt."""
    applied = set(map(tuple, store.progress(DICTIONARY_HISTORY).get("editions", [])))
    late_editions = sorted(
        edition
        for edition in source_editions - applied
        if applied and edition[0] < max(applied)[0]
    )
    if late_editions and (missing := sorted(applied - source_editions)):
        raise ValueError(
            f"editions {late_editions} call for a rebuild of the history, but the source lacks {missing}"
        )
    return set() if late_editions else applied


def _in_years(years: Sequence[int | None]) -> Column:
    matches_year = F.col("anio").isin([year for year in years if year is not None])
    return matches_year | F.col("anio").isNull() if None in years else matches_year
