from __future__ import annotations

import threading
from collections import Counter

import pytest

from statmart.cli import EXIT_BAD_DATA, main
from statmart.concurrency import run_concurrently
from statmart.plans.builds import checked_build, rebuild_marts
from statmart.plans.expectations import get_checks
from statmart.plans.lineage import COMPACT_MODELS, MAIN_MODELS
from statmart.plans.marts import dim_ce_indicadores_seeded
from statmart.plans.publishing import publish_checked
from statmart.sources.schemas import RAW_COLUMNS
from statmart.sources.warehouse import Warehouse
from tests.frames import row_multiset
from tests.samples import (
    CLEAN_TABLES,
    economic_row,
    append_rows,
    line,
    municipality_row,
)


@pytest.mark.parametrize(
    ("models", "kinds"),
    [(MAIN_MODELS, (54, 13, 8, 7)), (COMPACT_MODELS, (27, 7, 7, 1))],
)
def test_models_are_topologically_sorted_and_have_expected_checks(models, kinds):
    known_tables = set(RAW_COLUMNS)
    for name, model in models.items():
        assert known_tables.issuperset([*model.inputs, *model.parents])
        known_tables.add(name)
    expected = dict(
        zip(["not_null", "unique", "accepted_values", "relationships"], kinds)
    )
    assert Counter(check.kind for check in get_checks(models)) == expected


def test_steps_run_concurrently_and_wait_for_dependencies(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    completed = []

    def run_step(name):
        if name != "child":
            start_barrier.wait()
        if name == "broken":
            raise KeyError(name)
        completed.append(name)

    with pytest.raises(KeyError):
        run_concurrently(
            spark, run_step, ["broken", "sound", "child"], after={"child": ["broken"]}
        )
    assert completed == ["sound"]


def test_rebuild_after_interruption_matches_clean_run(
    spark, make_source, warehouse, monkeypatch
):
    source = make_source(**CLEAN_TABLES)
    original_publish = Warehouse.publish

    def interrupt_on_annual_fact(store, release):
        if release.table == "mart.fct_asignaciones_federales":
            raise InterruptedError
        return original_publish(store, release)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", interrupt_on_annual_fact)
        rebuild_marts(spark, source, warehouse)
    assert len(Warehouse(spark, warehouse).tables("mart")) == 10

    row_counts = {
        row.table_name: row.row_count
        for row in rebuild_marts(spark, source, warehouse).collect()
    }
    assert [count for name, count in row_counts.items() if name.startswith("fct_")] == [
        9,
        2,
        3,
        3,
        4,
    ]
    assert (
        spark.sql("SELECT sum(monto) FROM mart.fct_dof_asignaciones_mensuales").first()[
            0
        ]
        == 42.0
    )
    assert all(
        spark.catalog.tableExists(name)
        for name, model in MAIN_MODELS.items()
        if not model.layout
    )


def test_failed_model_skips_downstream_models_and_preserves_their_tables(
    spark, make_source, warehouse, tmp_path
):
    store = Warehouse(spark, warehouse)
    tables_with_warning = append_rows(
        CLEAN_TABLES, dof_asignaciones=[line(anexo=None, enero=1.0)]
    )
    first_run = checked_build(
        spark, make_source(**tables_with_warning), warehouse
    ).collect()
    assert {row.status for row in first_run} == {"ok"}
    assert [row.model for row in first_run if row.warnings] == [
        "fct_dof_asignaciones_mensuales"
    ]
    assert store.read("audit.checked_build").count() == 82

    tables_with_name_conflict = append_rows(
        CLEAN_TABLES,
        ce_catalogos_entidades_municipios=[
            municipality_row("14", "003", "JALISCO", "Otra")
        ],
    )
    options = [
        "--source",
        make_source(**tables_with_name_conflict),
        "--warehouse",
        warehouse,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["checked_build", *options]) == EXIT_BAD_DATA

    skipped_models = [
        "fct_censo_poblacion_entidad",
        "fct_censo_poblacion_municipio",
        "fct_dof_asignaciones_mensuales",
    ]
    second_run_df = spark.read.parquet(str(tmp_path / "out")).filter("status <> 'ok'")
    skipped_rows = [(name, "skipped", None, None, None) for name in skipped_models]
    assert row_multiset(second_run_df) == row_multiset(
        [("dim_entidades", "failed", 3, 1, 0), *skipped_rows]
    )
    unchanged_tables = [
        table for table in store.tables("mart") if store.current(table).number == 1
    ]
    assert unchanged_tables == [f"mart.{name}" for name in skipped_models]
    assert store.read("audit.checked_build").count() == 82 - len(
        get_checks(skipped_models)
    )


def test_publishes_only_tables_that_pass_validation(spark, make_source, warehouse):
    assert (
        main(
            [
                "publish_checked",
                "--source",
                make_source(**CLEAN_TABLES),
                "--warehouse",
                warehouse,
            ]
        )
        == 0
    )
    invalid_tables = append_rows(
        CLEAN_TABLES,
        ce_datos=[economic_row("19", "001", ue=1.0)],
        dof_asignaciones=[line(anexo=None, enero=1.0)],
    )
    assert row_multiset(
        publish_checked(spark, make_source(**invalid_tables), warehouse)
    ) == row_multiset(
        [
            ("fct_censo_economico", 10, 1, 0, False, 9),
            ("fct_dof_asignaciones_mensuales", 5, 0, 1, True, 5),
        ]
    )
    assert spark.table("mart.fct_censo_economico").count() == 9
    failed_checks_df = spark.table("audit.fct_censo_economico_checks").filter(
        "status <> 'pass'"
    )
    assert row_multiset(
        failed_checks_df.select("kind", "failures", "accepted")
    ) == row_multiset([("unique", 1, False)])


def test_csv_seed_overrides_key_indicator_table(spark, make_source, tmp_path):
    (tmp_path / "keys.csv").write_text(
        "nombre_columna,es_clave\nh001a,true\nh001a,true\nue,false\nUE,true\n"
    )
    indicators_df = dim_ce_indicadores_seeded(
        spark, make_source(**CLEAN_TABLES), key_list=str(tmp_path / "keys.csv")
    )
    assert row_multiset(
        indicators_df.select("nombre_columna", "es_indicador_clave")
    ) == row_multiset([("h001a", True), ("ue", False)])
