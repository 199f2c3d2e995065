"""Streaming recovery tests: each stream is interrupted right after a table is published, then restarted."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from statmart.plans.lineage import TableRegistry
from statmart.plans.marts import fct_censo_economico
from statmart.sources.warehouse import Warehouse
from statmart.streaming.census import REJECTS, stream_census_intake
from statmart.streaming.gazette import (
    MONTHLY_TOTALS,
    PUBLICATION_TOTALS,
    stream_monthly_allocations,
    stream_publication_months,
)
from statmart.streaming.runner import STATE_PROVIDER_KEY, is_replay
from tests.frames import row_multiset
from tests.samples import CLEAN_TABLES, economic_row, line, raw_table


@pytest.fixture
def run_with_a_stop(spark, make_source, warehouse, tmp_path, monkeypatch):
    """Stream `initial_rows`, fail once `fail_after_table` has rows, write `later_batches` and restart."""
    source = make_source(**CLEAN_TABLES)
    landing = tmp_path / "landing"
    original_record = Warehouse.record
    landing.mkdir()

    def run(job, table, fail_after_table, initial_rows, *later_batches):
        def publish_then_fail(store, release):
            original_record(store, release)
            if release.table == fail_after_table and release.folders:
                raise InterruptedError

        pq.write_table(raw_table(table, initial_rows), landing / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "record", publish_then_fail)
            job(spark, source, warehouse, str(landing))
        for index, rows in enumerate(later_batches):
            pq.write_table(raw_table(table, rows), landing / f"later-{index}.parquet")
        resumed_rows = row_multiset(
            job(spark, source, warehouse, str(landing), files_per_batch=1)
        )
        assert row_multiset(job(spark, source, warehouse, str(landing))) == resumed_rows
        return resumed_rows

    return run


def test_monthly_totals_count_each_line_exactly_once(run_with_a_stop):
    initial_rows = [line(enero=1.0, febrero=0.0), line("TOTAL", enero=99.0)]
    later_rows = [
        line(enero=1.0),
        line(year=None, ramo=None, enero=-2.0),
        line(es_total=None, enero=99.0),
    ]
    totals = run_with_a_stop(
        stream_monthly_allocations,
        "dof_asignaciones",
        MONTHLY_TOTALS,
        initial_rows,
        later_rows,
    )
    assert totals == row_multiset(
        [
            (2025, "14", 28, 1, 2, 2.0),
            (2025, "14", 28, 2, 1, 0.0),
            (None, "14", None, 1, 1, -2.0),
        ]
    )


def test_publication_totals_deduplicate_regardless_of_lateness(spark, run_with_a_stop):
    first = [
        line(anual=5.0),
        line(anual=5.0),
        line(ramo=None),
        line(anual=0.0),
        line(date="pronto", anual=99.0),
    ]
    second = [
        line("JALISCO", date="15/01/2025", anual=5.0),
        line(anual=6.0),
        line(ramo=None),
        line(anual=-0.0),
    ]
    third = [line(date="1999-12-31", anual=1.0), line(anual=6.0)]
    totals = run_with_a_stop(
        stream_publication_months,
        "dof_asignaciones",
        PUBLICATION_TOTALS,
        first,
        second,
        third,
    )
    january = date(2025, 1, 1)
    assert totals == row_multiset(
        [
            (january, 28, 3, 11.0),
            (january, None, 1, None),
            (date(1999, 12, 1), 28, 1, 1.0),
        ]
    )
    assert spark.conf.get(STATE_PROVIDER_KEY, None) is None


def test_intake_routes_rows_to_fact_and_reject_tables(
    spark, make_source, run_with_a_stop
):
    rows = CLEAN_TABLES["ce_datos"]
    initial_rows = [*rows[:4], economic_row(code="99", ue=1.0)]
    later_rows = [*rows[4:], economic_row(code=" ", ue=2.0), {}]
    totals = run_with_a_stop(
        stream_census_intake, "ce_datos", REJECTS, initial_rows, later_rows
    )
    rejected = [row[1:] for row in totals if row[0] == "rejected"]
    assert row_multiset(rejected) == row_multiset(
        [(2024, "municipio", "14", 2, 3.0), (None, None, None, 1, None)]
    )
    expected_df = TableRegistry(spark, make_source(**CLEAN_TABLES))[
        "fct_censo_economico"
    ]
    assert row_multiset(spark.table("mart.fct_censo_economico")) == row_multiset(
        expected_df
    )


def test_stream_defaults_to_source_without_landing_directory(spark, make_source):
    totals_df = stream_monthly_allocations(spark, make_source(**CLEAN_TABLES))
    assert totals_df.groupBy().sum("total").first()[0] == 42.0


def test_is_replay_raises_on_stale_checkpoint(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.append("lab.t", spark.range(1), last_batch=3)
    assert is_replay(store, "lab.t", 3) and not is_replay(store, "lab.t", 4)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_replay(store, "lab.t", 0)


def test_batch_built_fact_accepts_new_files_but_rejects_source_reingestion(
    spark, make_source, warehouse, tmp_path
):
    source = make_source(**CLEAN_TABLES)
    landing = tmp_path / "new"
    initial_count = fct_censo_economico(spark, source, warehouse).count()
    for invalid_landing in (None, f"{source}/ce_datos.parquet"):
        with pytest.raises(ValueError, match="new files only"):
            stream_census_intake(spark, source, warehouse, invalid_landing)

    landing.mkdir()
    pq.write_table(
        raw_table("ce_datos", [economic_row("19", "002", ue=1.0)]),
        landing / "late.parquet",
    )
    stream_census_intake(spark, source, warehouse, str(landing))
    assert spark.table("mart.fct_censo_economico").count() == initial_count + 1
    with pytest.raises(ValueError, match="new files only"):
        stream_census_intake(spark, source, warehouse)


def test_streaming_the_source_is_idempotent(spark, make_source, warehouse):
    source = make_source(**CLEAN_TABLES)
    first_run_rows = row_multiset(stream_census_intake(spark, source, warehouse))
    assert (
        row_multiset(stream_census_intake(spark, source, warehouse)) == first_run_rows
    )


def test_append_does_not_list_existing_directories(spark, warehouse, monkeypatch):
    store = Warehouse(spark, warehouse)
    with monkeypatch.context() as patch:
        for method_name in ("scan", "_point_view_at"):
            patch.setattr(
                Warehouse,
                method_name,
                lambda *_: pytest.fail("listed the table's folders"),
            )
        store.append("lab.t", spark.range(1))
        store.append("lab.t", spark.range(2))
    assert store.attach("lab.t") and spark.table("lab.t").count() == 3
