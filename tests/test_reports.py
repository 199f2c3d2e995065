"""Tests for reports and data quality checks, using small synthetic datasets and hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statmart.analysis import audits, industries, regional, revisions
from statmart.cli import EXIT_BAD_DATA, main
from statmart.dashboards import allocations, economic
from statmart.plans import builds, checks
from statmart.plans.lineage import TableRegistry, mart_table_name
from statmart.sources.warehouse import Warehouse
from tests.frames import row_multiset
from tests.samples import (
    CLEAN_TABLES,
    UNITS_LABEL,
    activity_row,
    population_row,
    economic_row,
    append_rows,
    line,
    municipality_row,
)


def failures(report_df) -> set[tuple]:
    return {tuple(row) for row in report_df.collect() if row.status != "pass"}


def test_census_revisions_ignore_rows_with_null_keys(spark, make_source):
    rows = [
        economic_row(code="", ue=9.0),
        economic_row(code=None, ue=1.0),
        economic_row(code=None, ue=2.0),
    ]
    rows += [
        economic_row(ue=1.0, h001a=5.0),
        economic_row(ue=7.0),
        economic_row(" 14", ue=2.0),
        economic_row(code=" ", ue=8.0),
    ]
    rows += [
        economic_row(year=None, ue=1.0),
        economic_row(year=None, ue=2.0),
        economic_row(None, ue=1.0),
        economic_row(None, ue=2.0),
    ]
    result_df = revisions.census_revisions(spark, make_source(ce_datos=rows))
    assert row_multiset(
        result_df.select(
            "codigo_actividad",
            "first_id",
            "last_id",
            "indicador",
            "old_value",
            "new_value",
        )
    ) == row_multiset(
        [
            (None, 1, 7, "ue", 9.0, 8.0),
            ("46", 4, 6, "ue", 1.0, 2.0),
            ("46", 4, 6, "h001a", 5.0, None),
        ]
    )


def test_shift_share_handles_new_removed_zero_and_suppressed_sectors(
    spark, make_source
):
    employment = {
        ("001", "46"): {2019: 100.0, 2024: 150.0},
        ("001", "31-33"): {2024: 90.0},
        ("002", "46"): {2019: 0.0, 2024: 60.0},
        ("002", "31-33"): {2019: 100.0},
        ("003", "46"): {2019: 500.0, 2024: None},
    }
    rows = [
        economic_row("14", *key, year=year, h001a=value)
        for key, by_year in employment.items()
        for year, value in by_year.items()
    ]
    result_df = regional.employment_shift_share(
        spark, make_source(**{**CLEAN_TABLES, "ce_datos": rows})
    )
    # Employment grows 50% overall and 110% in retail (46), and falls 10% in manufacturing (31-33).
    assert {row.cve_mun: row[2:] for row in result_df.collect()} == {
        "001": pytest.approx((100, 240, 50, 60, 30, 0)),
        "002": pytest.approx((100, 60, 50, -60, -30, 0)),
        "003": (0, 0, 0, 0, 0, 1),
    }


def test_late_arriving_undated_allocation_is_neither_first_nor_current(
    spark, make_source
):
    rows = [
        line(date="2025-03-01", anual=12.0),
        line(anual=10.0),
        line(date="", anual=99.0),
        line(ramo=33, anual=1.0),
    ]
    rows += [line(ramo=23, date=None, anual=3.0), line(ramo=23, date=None, anual=4.0)]
    result_df = revisions.allocation_corrections(
        spark, make_source(**{**CLEAN_TABLES, "dof_asignaciones": rows})
    )
    assert row_multiset(
        result_df.select(
            "ramo", "line_count", "first_amount", "current_amount", "excess"
        )
    ) == row_multiset([(28, 3, 10.0, 12.0, 109.0), (23, 2, 3.0, 4.0, 3.0)])


def test_allocation_gaps_report_state_missing_from_fund_in_next_year(
    spark, make_source
):
    source = make_source(
        **append_rows(
            CLEAN_TABLES,
            dof_asignaciones=[line(year=2026), line("Nuevo Lion", year=2026)],
        )
    )
    assert row_multiset(revisions.allocation_gaps(spark, source)) == row_multiset(
        [(2026, 28, 1, "Fondo Uno", "19")]
    )


@pytest.mark.parametrize(
    ("job", "damage", "expected"),
    [
        (
            checks.staging_checks,
            {"cp_datos": [population_row(year=None)] * 2},
            [("stg_cp__datos", "anio", "not_null", 2, "error")],
        ),
        (
            checks.intermediate_checks,
            {"ce_datos": [economic_row(), economic_row()]},
            [("int_ce__datos", "censo_economico_sk", "unique", 1, "error")],
        ),
        (
            checks.dimension_checks,
            {
                "ce_catalogos_entidades_municipios": [
                    municipality_row("14", "009", "JALISCO", "Villa Nueva")
                ],
                "ce_catalogos_actividades": [activity_row("47", "Grupo")],
            },
            [
                ("dim_entidades", "cve_ent", "unique", 1, "error"),
                ("dim_scian", "nivel", "accepted_values", 1, "error"),
            ],
        ),
        (
            checks.fact_checks,
            {
                "dof_asignaciones": [line(anexo=None, enero=1.0, mayo=2.0)],
                "cp_datos": [population_row("19", pobfem=1.0)],
            },
            [
                ("fct_dof_asignaciones_mensuales", "tipo_ramo", "not_null", 2, "warn"),
                (
                    "fct_censo_poblacion_entidad",
                    "indicador",
                    "relationships",
                    1,
                    "error",
                ),
            ],
        ),
        (
            checks.compact_checks,
            {"dof_presupuesto": [line(year=None, enero=1.0, mayo=2.0)]},
            [
                ("stg_dof__presupuesto", "anio", "not_null", 1, "error"),
                ("fct_presupuesto_mensual", "anio", "not_null", 2, "error"),
            ],
        ),
    ],
)
def test_check_jobs_report_exactly_the_injected_violations(
    spark, make_source, job, damage, expected
):
    assert failures(
        job(spark, make_source(**append_rows(CLEAN_TABLES, **damage)))
    ) == set(expected)


def test_fact_checks_detect_violations_present_only_in_stored_table(
    spark, make_source, warehouse
):
    source = make_source(**CLEAN_TABLES)
    name = "fct_asignaciones_federales"
    Warehouse(spark, warehouse).replace(
        mart_table_name(name),
        TableRegistry(spark, source)[name].withColumn("cve_ent", F.lit("99")),
    )
    assert (name, "cve_ent", "relationships", 3, "error") in failures(
        checks.fact_checks(spark, source, warehouse)
    )


def test_allocations_per_capita_use_latest_census_as_of_allocation_year(
    spark, make_source
):
    extra_rows = {
        "cp_datos": [population_row("14", year=2010, pobtot=200.0)],
        "dof_asignaciones": [line(year=2019, enero=50.0)],
    }
    result_df = regional.allocations_per_capita(
        spark, make_source(**append_rows(CLEAN_TABLES, **extra_rows))
    )
    assert row_multiset(result_df) == row_multiset(
        [
            (2019, "14", "Participaciones", 50.0, 2010, 200.0, 0.25),
            (2025, "14", "Participaciones", 30.0, 2020, 400.0, 0.075),
            (2025, "14", "Aportaciones", 5.0, 2020, 400.0, 0.0125),
            (2025, "19", "Participaciones", 7.0, None, None, None),
        ]
    )


def test_location_quotients(spark, make_source):
    result_df = regional.sector_specialization(
        spark, make_source(**CLEAN_TABLES)
    ).filter("anio = 2024")
    # Retail (46) accounts for 37 of the 42 establishments.
    assert {
        row[1:4]: row.location_quotient for row in result_df.collect()
    } == pytest.approx(
        {
            ("14", "001", "46"): 42 / 37,
            ("14", "002", "46"): 0.8 * 42 / 37,
            ("14", "002", "31-33"): 0.2 * 42 / 5,
            ("19", "001", "46"): 42 / 37,
        }
    )


def test_industry_classes_roll_up_to_every_ancestor(spark, make_source):
    activities = [
        activity_row("46111", "Subrama"),
        activity_row("461110", "Clase"),
        activity_row("461111", "Clase"),
    ]
    rows = [
        economic_row(code="461110", ue=1.0, h001a=4.0),
        economic_row("14", "002", "461110", ue=2.0),
        economic_row(code="461111", ue=5.0),
    ]
    source = make_source(
        **append_rows(CLEAN_TABLES, ce_catalogos_actividades=activities, ce_datos=rows)
    )
    result_df = regional.industry_rollup(spark, source).select(
        "codigo", "class_count", "ue_total", "h001a_total"
    )
    ancestor_rows = [(code, 2, 8.0, 4.0) for code in ("46", "461", "4611", "46111")]
    assert row_multiset(result_df) == row_multiset(
        [*ancestor_rows, ("461110", 1, 3.0, 4.0), ("461111", 1, 5.0, None)]
    )


def test_published_totals_are_reconciled_against_detail_rows(spark, make_source):
    extra_rows = {
        "ce_datos": [economic_row(code="461", ue=6.0)],
        "dof_asignaciones": [line("Jalsico", anual=2.0)],
    }
    source = make_source(**append_rows(CLEAN_TABLES, **extra_rows))
    industry_df = audits.reconcile_industry_totals(spark, source).filter(
        "difference IS NOT NULL"
    )
    assert row_multiset(
        industry_df.select("codigo_padre", "difference")
    ) == row_multiset([("46", 4.0), ("461", 3.0)])
    population_df = audits.reconcile_population_totals(spark, source).filter(
        "difference IS NOT NULL"
    )
    assert row_multiset(
        population_df.select("nivel_geografico", "difference")
    ) == row_multiset([("nacional", 600.0), ("entidad", 0.0)])
    assert row_multiset(
        audits.reconcile_allocation_totals(spark, source).drop("anio", "ramo", "anexo")
    ) == row_multiset(
        [
            ("Fondo Uno", 37.0, 2, 2, 37.0, 37.0, 2.0, 0.0),
            ("Fondo Dos", None, 1, 1, 5.0, 5.0, None, None),
        ]
    )


def test_states_are_ranked_by_total_allocation(spark, make_source):
    assert row_multiset(
        allocations.dof_by_state(spark, make_source(**CLEAN_TABLES))
    ) == row_multiset(
        [
            (1, "Jalisco", "Participaciones", 30.0, 35.0, 1),
            (2, "Nuevo León", "Participaciones", 7.0, 7.0, 2),
            (3, "Jalisco", "Aportaciones", 5.0, 35.0, 1),
        ]
    )


def test_dashboard_refreshes_compute_every_chart_for_a_state(spark, make_source):
    def collect_chart_rows(job):
        rows = (
            job(spark, make_source(**CLEAN_TABLES))
            .filter("nombre_entidad = 'Nuevo León'")
            .collect()
        )
        return row_multiset((row.chart, row.label, row.total) for row in rows)

    assert collect_chart_rows(economic.ce_dashboard_refresh) == row_multiset(
        [
            ("ce_heading", f"Nuevo León -- {UNITS_LABEL}", None),
            ("ce_total", None, 7.0),
            ("ce_by_sector", "Tiendas", 7.0),
            ("ce_sector_summary", f"1. Sector | Tiendas | {UNITS_LABEL}", 7.0),
            ("ce_activity_detail", f"1. Sector | Tiendas | {UNITS_LABEL}", 7.0),
            ("ce_by_municipality", "Puerto Seco", 7.0),
        ]
    )
    assert collect_chart_rows(allocations.dof_dashboard_refresh) == row_multiset(
        [
            ("dof_heading", "Nuevo León", None),
            ("dof_by_branch_type", "Participaciones | 2025", 7.0),
            ("dof_monthly_series", "3 | 2025 | Participaciones", 7.0),
            ("dof_by_state", "Nuevo León | Participaciones", 7.0),
            ("dof_by_fund", "Fondo Uno | Participaciones", 7.0),
            (
                "dof_detail",
                "Nuevo León | 2025 | Participaciones | Fondo Uno | 3 | marzo",
                7.0,
            ),
        ]
    )


def test_refresh_updates_only_dependent_marts_and_audit_detects_regressions(
    spark, make_source, warehouse
):
    store = Warehouse(spark, warehouse)
    builds.rebuild_marts(spark, make_source(**CLEAN_TABLES), warehouse)
    baseline_audit_df = checks.audit_stored_marts(spark, warehouse)
    assert {row[3:] for row in baseline_audit_df.collect()} == {
        (None, 0, "pass", False)
    }

    updated_source = make_source(
        **append_rows(
            CLEAN_TABLES,
            ce_datos=[CLEAN_TABLES["ce_datos"][0]],
            cp_datos=[population_row("19", pobtot=1.0)],
        )
    )
    changes_df = builds.refresh_changed_marts(
        spark, updated_source, warehouse, ["ce_datos"]
    )
    assert row_multiset(changes_df.filter("refreshed")) == row_multiset(
        [("fct_censo_economico", True, 9, 10, 1, 0)]
    )
    assert [
        table for table in store.tables("mart") if store.current(table).number > 1
    ] == [mart_table_name("fct_censo_economico")]

    assert main(["audit_stored_marts", "--source", warehouse]) == EXIT_BAD_DATA
    regressions_df = store.read(checks.STORED_AUDIT).filter("worsened")
    assert row_multiset(regressions_df) == row_multiset(
        [("fct_censo_economico", "censo_economico_sk", "unique", 0, 1, "error", True)]
    )


def test_size_band_structure_computes_sector_share_and_coverage(spark, make_source):
    rows = [
        economic_row("14", "002", band="1", ue=8.0, h001a=10.0, a111a=50.0),
        economic_row(band="7", ue=3.0, a111a=99.0),
    ]
    result_df = industries.size_band_structure(
        spark, make_source(**append_rows(CLEAN_TABLES, ce_datos=rows))
    )
    assert row_multiset(
        result_df.drop("anio", "cve_ent", "codigo_sector")
    ) == row_multiset(
        [
            ("1", "Micro", 12.0, 10.0, 1, 5.0, 0.8, 0.5),
            ("7", None, 3.0, None, 1, None, 0.2, 0.5),
        ]
    )


def test_activity_colocation_pairs_classes_in_same_municipality(spark, make_source):
    class_suffixes = {"001": "1122", "002": "13", "003": "3", "004": "3"}
    rows = [
        economic_row("14", municipality, f"46111{digit}", ue=1.0)
        for municipality, digits in class_suffixes.items()
        for digit in digits
    ]
    activities = [activity_row(f"46111{digit}", "Clase") for digit in "123"]
    source = make_source(
        ce_datos=[*rows, economic_row("14", "004", "461112", ue=0.0)],
        ce_catalogos_actividades=activities,
    )
    assert sorted(industries.activity_colocation(spark, source).collect()) == [
        (2024, "461111", "461112", 2, 1, 1, 0.5, 2.0),
        (2024, "461111", "461113", 2, 3, 1, pytest.approx(1 / 3), pytest.approx(2 / 3)),
    ]
