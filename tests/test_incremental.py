from __future__ import annotations

import pytest

from statmart.plans import incremental
from statmart.plans.incremental import (
    CENSUS_FACT,
    CURRENT_ALLOCATIONS,
    get_applied_batches,
    merge_batch,
)
from statmart.plans.lineage import TableRegistry
from statmart.sources.warehouse import Warehouse
from tests.frames import row_multiset
from tests.samples import (
    ALIASES,
    CLEAN_TABLES,
    economic_row,
    dictionary_row,
    append_rows,
    line,
)

NOTICES = [
    line(date="2025-03-01", anual=1.0),
    line(year=2024, anual=2.0),
    line(date="15/01/2025", anual=3.0),
    line(year=None, fondo=None, date=None, anual=4.0),
    line(date="sin fecha", anual=5.0),
    line(year=None, fondo=None, date=None, anual=None),
]
CURRENT_LINES = [(1, 1.0), (2, 2.0), (6, None)]


def get_partition_files(store, table, year):
    return {path for path in store.read(table).inputFiles() if f"anio={year}" in path}


def test_year_reload_matches_full_rebuild_and_preserves_other_partitions(
    spark, make_source, warehouse
):
    store = Warehouse(spark, warehouse)
    initial_tables = append_rows(
        CLEAN_TABLES,
        ce_datos=[economic_row(year=None, ue=2.0), economic_row(year=2014, ue=3.0)],
    )
    incremental.load_census_by_year(spark, make_source(**initial_tables), warehouse)
    original_files = get_partition_files(store, CENSUS_FACT, 2019)

    unchanged_rows = [
        row for row in initial_tables["ce_datos"] if row["anio"] in (2019, None)
    ]
    updated_source = make_source(
        **{
            **CLEAN_TABLES,
            "ce_datos": [*unchanged_rows, economic_row(ue=1.0), economic_row(ue=1.0)],
        }
    )
    totals_df = incremental.load_census_by_year(
        spark, updated_source, warehouse, years=[2014, 2024, 2024]
    )

    assert row_multiset(
        totals_df.select("anio", "row_count", "ue_total")
    ) == row_multiset([(2019, 1, 8.0), (2024, 2, 2.0), (None, 1, 2.0)])
    assert row_multiset(store.read(CENSUS_FACT)) == row_multiset(
        TableRegistry(spark, updated_source)["fct_censo_economico"]
    )
    assert (
        original_files
        and get_partition_files(store, CENSUS_FACT, 2019) == original_files
    )


def test_upsert_resumes_after_interruption_and_processes_only_new_rows(
    spark, make_source, warehouse, monkeypatch
):
    store = Warehouse(spark, warehouse)
    source = make_source(alias_entidades=ALIASES, dof_asignaciones=NOTICES)
    original_publish = Warehouse.publish

    def fail_on_second_batch(self, release):
        if release.number == 2:
            raise InterruptedError
        return original_publish(self, release)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_on_second_batch)
        incremental.upsert_allocations(spark, source, warehouse)
    assert get_applied_batches(store) == [[1, 2]]

    resumed_df = incremental.upsert_allocations(spark, source, warehouse, batches=2)
    assert row_multiset(resumed_df.select("id_fuente", "anual")) == row_multiset(
        CURRENT_LINES
    )

    original_files = get_partition_files(store, CURRENT_ALLOCATIONS, 2024)
    updated_source = make_source(
        alias_entidades=ALIASES,
        dof_asignaciones=[*NOTICES, line(date="01/03/2025"), line("Otro")],
    )
    current_df = incremental.upsert_allocations(spark, updated_source, warehouse)
    assert row_multiset(current_df.select("id_fuente", "anual")) == row_multiset(
        [(7, None), *CURRENT_LINES[1:]]
    )
    assert get_applied_batches(store) == [[1, 2], [3, 4], [5, 6], [7, 7], [8, 8]]
    assert (
        original_files
        and get_partition_files(store, CURRENT_ALLOCATIONS, 2024) == original_files
    )


def test_merge_batch_handles_out_of_order_overlapping_and_replayed_batches(
    spark, make_source, warehouse
):
    store = Warehouse(spark, warehouse)
    source = make_source(alias_entidades=ALIASES, dof_asignaciones=NOTICES)
    for first_id, last_id in [(3, 6), (1, 4), (3, 6)]:
        merge_batch(TableRegistry(spark, source), store, first_id, last_id)
    assert row_multiset(
        store.read(CURRENT_ALLOCATIONS).select("id_fuente", "anual")
    ) == row_multiset(CURRENT_LINES)
    assert store.current(CURRENT_ALLOCATIONS).number == 2


def test_dictionary_history_handles_new_replayed_and_late_arriving_editions(
    spark, make_source, warehouse
):
    def load_history(*editions):
        source = make_source(
            ce_diccionarios_datos=[
                dictionary_row("UE", description, year)
                for year, description in editions
            ]
        )
        history_df = incremental.dictionary_history(spark, source, warehouse)
        return sorted(
            map(
                tuple,
                history_df.select(
                    "version_no", "descripcion", "valid_from", "valid_to"
                ).collect(),
            )
        )

    assert load_history() == []
    assert load_history((2014, "a")) == [(1, "a", 2014, None)]
    expected = [(1, "a", 2014, 2024), (2, "b", 2024, None)]
    assert load_history((2024, "b")) == expected
    assert load_history((2014, "a"), (2024, "b")) == expected
    with pytest.raises(ValueError, match="rebuild"):
        load_history((2019, "b"))
    assert load_history((2014, "a"), (2019, "b"), (2024, "b")) == [
        (1, "a", 2014, 2019),
        (2, "b", 2019, None),
    ]
