"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from statmart.jobs import JOBS
from statmart.models.population import state_fact
from statmart.operators import sizing
from statmart.operators.quality import run_checks
from statmart.plans.expectations import get_checks
from statmart.plans.lineage import INDICATOR_LAYOUT, TableRegistry
from statmart.sources import scratch
from statmart.sources.layout import Layout
from tests.frames import row_multiset, create_df, explain_plan
from tests.samples import CLEAN_TABLES, append_rows, municipality_row


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "year"),
    [("dof_monthly_series", 2025), ("dof_heading", 2025), ("ce_search", 2024)],
)
def test_year_filter_is_pushed_down_to_raw_scan(spark, sample, name, year):
    assert f"EqualTo(anio,{year})" in explain_plan(JOBS[name](spark, sample))


def test_geographic_level_filter_is_pushed_down_to_scan(spark, sample):
    assert "StringContains(mun,000)" in explain_plan(
        TableRegistry(spark, sample)["fct_censo_poblacion_entidad"]
    )
    assert "StringContains(loc,0000)" in explain_plan(
        TableRegistry(spark, sample)["fct_censo_poblacion_municipio"]
    )


def test_checks_on_same_table_share_one_scan(spark, sample):
    report_df = run_checks(TableRegistry(spark, sample), get_checks(["int_ce__datos"]))
    assert explain_plan(report_df).count("ce_datos.parquet") == 1


def test_large_municipality_lookup_is_shuffled_but_states_are_broadcast(
    spark, make_source, configure, monkeypatch
):
    municipalities = [
        municipality_row("14", str(number), "Jalisco", f"Pueblo {number}")
        for number in range(1000, 21_000)
    ]
    source = make_source(
        **append_rows(CLEAN_TABLES, ce_catalogos_entidades_municipios=municipalities)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    monkeypatch.setattr(sizing, "SMALL_BYTES", 20 * 1024)
    tables = TableRegistry(spark, source)
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#\d+, (\w+)",
        explain_plan(tables["fct_dof_asignaciones_mensuales"]),
    )
    assert shuffle_keys == [
        ("cve_ent", "nombre_entidad")
    ], "only the distinct states are shuffled"
    assert (
        get_plan_operators(tables["fct_censo_poblacion_municipio"]).count(
            "SortMergeJoin"
        )
        == 1
    )


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, sample, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    broadcast_df = TableRegistry(spark, sample)["fct_censo_economico_compact"]
    monkeypatch.setattr(sizing, "SMALL_BYTES", 100)
    sort_merge_df = TableRegistry(spark, sample)["fct_censo_economico_compact"]
    assert "BroadcastHashJoin" in get_plan_operators(
        broadcast_df
    ) and "SortMergeJoin" in get_plan_operators(sort_merge_df)
    assert row_multiset(broadcast_df) == row_multiset(sort_merge_df)


@pytest.mark.parametrize(
    "name", ["ce_switchboard", "ce_by_municipality", "dof_by_fund", "query_marts"]
)
def test_charts_and_views_do_not_materialize_large_tables(
    spark, make_source, monkeypatch, name
):
    source = make_source(**CLEAN_TABLES)
    expected = row_multiset(JOBS[name](spark, source))
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda spark: pytest.fail("asked for a folder to write to"),
    )
    assert row_multiset(JOBS[name](spark, source)) == expected


def test_unpivoted_economic_view_does_not_repartition_fact_table(spark, sample):
    assert "RoundRobinPartitioning" not in explain_plan(
        JOBS["ce_switchboard"](spark, sample)
    )


def test_descriptions_are_added_after_range_shuffle_and_sort_order_is_preserved(
    spark, sample, warehouse, configure
):
    name = "fct_censo_poblacion_municipio"
    fact_df = TableRegistry(spark, sample).derive(
        name, distribute=INDICATOR_LAYOUT.distribute
    )
    (shuffle_input,) = re.findall(
        r"Exchange\nInput (.*)\nArguments: rangepartitioning", explain_plan(fact_df)
    )
    assert "valor" in shuffle_input and "descripcion" not in shuffle_input

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    JOBS[name](spark, sample, warehouse)
    files = sorted(Path(warehouse).rglob("part-*.parquet"))
    indicators = [
        value
        for file in files
        for value in pq.ParquetFile(file).read()["indicador"].to_pylist()
    ]
    assert len(files) > 1 and indicators == sorted(indicators)


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test."""
    plans, original_write = [], Layout.write

    def capture_plan_and_write(layout, df, path):
        plans.append(explain_plan(layout.arrange(df)))
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name", ["fct_censo_poblacion_entidad", "fct_censo_poblacion_municipio"]
)
def test_population_fact_write_excludes_descriptions_from_sort(
    spark, make_source, warehouse, write_plans, name
):
    JOBS[name](spark, make_source(**CLEAN_TABLES), warehouse)
    (sort_input,) = re.findall(r"\) Sort\nInput (.*valor.*)", write_plans[-1])
    assert "descripcion" not in sort_input


def test_fact_descriptions_are_excluded_from_build_sorts_shuffles_and_audit_scans(
    spark, make_source, warehouse, write_plans
):
    JOBS["rebuild_marts"](spark, make_source(**CLEAN_TABLES), warehouse)
    operator_inputs = re.findall(
        r"\) (?:Sort|Exchange)\nInput (.*valor.*)", "".join(write_plans)
    )
    assert operator_inputs and not any(
        "descripcion" in columns for columns in operator_inputs
    )

    JOBS["audit_stored_marts"](spark, warehouse)
    read_schemas = re.findall(r"ReadSchema: (.*valor.*)", write_plans[-1])
    assert len(read_schemas) == 2 and not any(
        "descripcion" in columns for columns in read_schemas
    )


@pytest.mark.parametrize("small_bytes", [sizing.SMALL_BYTES, 0])
def test_state_fact_preserves_rows_and_order_with_missing_null_or_multiple_descriptions(
    spark, monkeypatch, small_bytes
):
    monkeypatch.setattr(sizing, "SMALL_BYTES", small_bytes)
    total_rows = [
        (2020, "14", 1.0, 2.0, 3.0),
        (2020, "14", 1.0, None, None),
        (None, None, None, 4.0, 5.0),
    ]
    totals_df = create_df(
        spark, "anio int, cve_ent string, z double, a_b double, a1 double", total_rows
    )
    indicator_rows = [
        ("z", "Zeta"),
        ("a_b", "One"),
        ("a_b", None),
        (None, "Nameless"),
        ("unused", "Other"),
    ]
    indicators_df = create_df(
        spark, "nombre_columna string, descripcion string", indicator_rows
    )
    states_df = create_df(
        spark, "cve_ent string, nombre_entidad string", [("14", "Jalisco")]
    )
    jalisco = (2020, "14", "Jalisco")
    null_state = (None, None, None)
    expected = [
        (*null_state, "a1", None, 5.0),
        (*jalisco, "a1", None, 3.0),
        *((*null_state, "a_b", description, 4.0) for description in ("One", None)),
        *((*jalisco, "a_b", description, 2.0) for description in ("One", None)),
        *[(*jalisco, "z", "Zeta", 1.0)] * 2,
    ]
    sorted_rows = state_fact(
        totals_df, indicators_df, states_df, INDICATOR_LAYOUT.arrange
    ).collect()
    assert (
        row_multiset(sorted_rows)
        == row_multiset(state_fact(totals_df, indicators_df, states_df))
        == row_multiset(expected)
    )
    assert [row[:4] for row in sorted_rows] == [row[:4] for row in expected]
    no_descriptions_df = state_fact(
        totals_df, indicators_df.limit(0), states_df, INDICATOR_LAYOUT.arrange
    )
    assert [row.descripcion for row in no_descriptions_df.collect()] == [None] * 6
    assert (
        state_fact(
            totals_df.limit(0), indicators_df, states_df, INDICATOR_LAYOUT.arrange
        ).collect()
        == []
    )
