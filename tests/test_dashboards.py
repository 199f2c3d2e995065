"""Tests for non-default dashboard selections and queries against materialized marts."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from statmart.analysis.adhoc import query_marts
from statmart.cli import main
from statmart.dashboards import allocations, economic
from statmart.dashboards.custom import custom_chart
from statmart.dashboards.economic_data import EconomicDashboard
from statmart.operators.selection import filter_by_selection
from statmart.plans.builds import rebuild_marts
from statmart.plans.lineage import TableRegistry
from statmart.sources.warehouse import Warehouse
from tests.frames import row_multiset, explain_plan
from tests.samples import (
    CLEAN_TABLES,
    UNITS_LABEL,
    append_rows,
    line,
    municipality_row,
    write_source,
)


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory):
    """Build the marts and return job arguments with a nonexistent source, so jobs can only read the marts."""
    base_dir = tmp_path_factory.mktemp("marts")
    rebuild_marts(
        spark,
        write_source(base_dir / "source", CLEAN_TABLES),
        str(base_dir / "warehouse"),
    )
    return spark, str(base_dir / "no-source"), str(base_dir / "warehouse")


@pytest.mark.parametrize(
    ("keys", "selection"),
    [
        (
            ["nombre_municipio", "descripcion_corta"],
            {"descripcion_corta": [], "nombre_entidad": []},
        ),
        (
            ["descripcion_actividad", "anio"],
            {"anio": [2019, 2024], "nivel_scian": [], "nombre_municipio": "Villa Alta"},
        ),
        (
            ["nombre_entidad"],
            {
                "nivel_geografico": [],
                "nombre_entidad": [],
                "descripcion_sector": ["Tiendas"],
            },
        ),
        (
            ["descripcion_sector"],
            {"descripcion_corta": ["Personal", UNITS_LABEL, None]},
        ),
        ([], {"descripcion_corta": "Sin tal rótulo"}),
        ([], {"nombre_entidad": "Sin tal estado", "nivel_scian": "9. Nada"}),
    ],
)
def test_wide_format_totals_match_long_format_totals(marts, keys, selection):
    dashboard = EconomicDashboard(TableRegistry(*marts))
    long_df = filter_by_selection(
        dashboard.dataset(), **dashboard.active_filters(selection)
    )
    assert row_multiset(dashboard.totals(keys, selection)) == row_multiset(
        long_df.groupBy(*keys).agg(F.sum("valor"))
    )


def test_fixed_level_chart_ignores_selected_level(marts):
    rama_selection = {"nivel_scian": "3. Rama"}
    assert row_multiset(economic.ce_by_sector(*marts, rama_selection)) == row_multiset(
        [(1, "Tiendas", 34.0), (2, "Talleres", 5.0)]
    )
    assert row_multiset(
        economic.ce_by_municipality(*marts, rama_selection)
    ) == row_multiset([(1, "Villa Alta", 3.0)])


def test_selected_sectors_cross_filter_municipalities(marts):
    assert row_multiset(economic.ce_cross_filter(*marts, sectors=1)) == row_multiset(
        [(1, "Villa Baja", 20.0), (2, "Villa Alta", 14.0)]
    )


def test_filter_options_cascade_from_parent_filter(marts):
    options_df = economic.ce_filter_options(*marts, {"nombre_entidad": "Nuevo León"})
    municipalities_df = options_df.filter("filter_name = 'nombre_municipio'")
    funds_df = allocations.dof_filter_options(*marts, ["Participaciones"]).filter(
        "filter_name = 'fondo'"
    )
    assert [
        row.option_value for row in municipalities_df.union(funds_df).collect()
    ] == ["Puerto Seco", "Fondo Uno"]


def test_filter_options_support_search(marts):
    assert row_multiset(
        allocations.dof_filter_options(*marts, search="LEÓN")
    ) == row_multiset([("nombre_entidad", "Nuevo León")])


def test_search_is_applied_before_row_numbering(marts):
    result_df = allocations.dof_detail(*marts, search="FONDO d")
    assert row_multiset(result_df.select("ordinal", "fondo", "total")) == row_multiset(
        [(1, "Fondo Dos", 5.0)]
    )


def test_captions_for_empty_and_small_selections(marts):
    assert row_multiset(economic.ce_heading(*marts, {"anio": 1900})) == row_multiset(
        [(0, " -- ")]
    )
    captions_df = allocations.dof_heading(
        *marts, {"none": {"anio": 1900}, "all": {"nombre_entidad": []}}
    )
    assert row_multiset(captions_df) == row_multiset(
        [("none", 0, ""), ("all", 2, "Jalisco, Nuevo León")]
    )


@pytest.mark.parametrize(
    "selection", [{"estado": "Jalisco"}, {"nombre_entidad": ["Jalisco", "Puebla"]}]
)
def test_rejects_invalid_selection(marts, selection):
    with pytest.raises(ValueError, match="filter"):
        economic.ce_total(*marts, selection)


def test_cli_passes_selection_to_job(marts, capsys):
    _, source, warehouse = marts
    selection = '{"nombre_entidad": "Nuevo León"}'
    assert (
        main(
            [
                "dof_by_fund",
                "--source",
                source,
                "--warehouse",
                warehouse,
                "--selection",
                selection,
            ]
        )
        == 0
    )
    assert "|Fondo Uno|Participaciones|  7.0|" in capsys.readouterr().out


def test_query_parameters_are_bound_not_interpolated(marts):
    marts[0].sql("DROP VIEW mart.dim_entidades")
    sql = "SELECT cve_ent FROM mart.dim_entidades WHERE nombre_entidad = :name;"
    assert row_multiset(query_marts(*marts, sql, {"name": "Jalisco"})) == row_multiset(
        [("14",)]
    )
    # Simulate a SQL injection attempt.
    assert query_marts(*marts, sql, {"name": "x' OR '1' = '1"}).isEmpty()
    assert "EqualTo(indicador,pobtot)" in explain_plan(query_marts(*marts))


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW mart.dim_entidades",
        "CREATE TABLE copied AS SELECT 1",
        "WITH one AS (SELECT 1) INSERT INTO elsewhere SELECT * FROM one",
        "FROM dim_entidades INSERT INTO elsewhere SELECT *",
        "SELECT 1; DROP VIEW mart.dim_entidades",
        "/* SELECT */ SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'DROP VIEW mart.dim_entidades'",
    ],
)
def test_rejects_write_statements(marts, sql):
    with pytest.raises(ValueError, match="read-only"):
        query_marts(*marts, sql)


@pytest.mark.parametrize(
    "name",
    [
        "mart.dim_entidades",
        "`MART` . `dim_entidades`",
        "spark_catalog.mart.dim_entidades",
    ],
)
def test_qualified_table_name_never_resolves_to_another_warehouse(
    spark, marts, make_source, warehouse, name
):
    other_source = make_source(
        ce_catalogos_entidades_municipios=[
            municipality_row("05", "001", "Coahuila", "Villa Seca")
        ]
    )
    sql = f"SELECT cve_ent, 'mart.dim_entidades' FROM {name} -- it's a comment"
    Warehouse(spark, marts[2]).attach("mart.dim_entidades")
    for other_warehouse in (warehouse, None):
        assert row_multiset(
            query_marts(spark, other_source, other_warehouse, sql, {})
        ) == row_multiset([("05", "mart.dim_entidades")])
    assert {row.cve_ent for row in query_marts(*marts, sql, {}).collect()} == {
        "14",
        "19",
    }


def test_rejects_audit_table_from_another_warehouse(spark, marts, warehouse):
    Warehouse(spark, warehouse).replace("audit.visits", spark.range(3))
    assert (
        query_marts(
            spark, marts[1], warehouse, "SELECT * FROM audit.visits", {}
        ).count()
        == 3
    )
    with pytest.raises(LookupError, match="audit.visits"):
        query_marts(*marts, "SELECT * FROM audit.visits", {})


@pytest.mark.parametrize(
    ("job", "restated"),
    [
        (economic.ce_heading, {"anio": 2024}),
        (economic.ce_sector_summary, {"anio": 2024}),
        (economic.ce_activity_detail, {"anio": 2024}),
        (partial(economic.ce_search, text="tiendas"), {"anio": 2024}),
        (allocations.dof_by_state, {"anio": 2025}),
        (partial(allocations.dof_detail_page, page=1), {"fondo": []}),
        (allocations.dof_series_matrix, {"fondo": []}),
    ],
)
def test_explicit_default_selection_does_not_change_result(marts, job, restated):
    assert row_multiset(job(*marts, restated)) == row_multiset(job(*marts))


@pytest.mark.parametrize(
    ("aggregate", "establishments", "amounts"),
    [
        ("sum", 39.0, 30.0),
        ("MIN", 4.0, 10.0),
        ("max", 20.0, 20.0),
        ("count", 4, 2),
        ("avg", 9.75, 15.0),
    ],
)
def test_aggregates_on_materialized_and_derived_facts(
    spark, marts, make_source, aggregate, establishments, amounts
):
    for job_args in (marts, (spark, make_source(**CLEAN_TABLES), None)):
        assert (
            economic.ce_total(*job_args, aggregate=aggregate).first().total
            == establishments
        )
        assert (
            allocations.dof_by_fund(*job_args, {"fondo": "Fondo Uno"}, aggregate)
            .first()
            .total
            == amounts
        )


def test_rejects_unknown_aggregate(marts):
    with pytest.raises(ValueError, match="no aggregate"):
        economic.ce_total(*marts, aggregate="median")


def test_pivot_infers_series_from_data_and_drops_empty_series(spark, make_source):
    source = make_source(
        **append_rows(
            CLEAN_TABLES,
            dof_asignaciones=[line(year=2024, enero=1.0), line(year=2023, anual=9.0)],
        )
    )
    yearly_df = allocations.dof_yearly_matrix(spark, source, selection={"anio": []})
    assert yearly_df.columns == ["tipo_ramo", "2024", "2025"]
    assert row_multiset(yearly_df) == row_multiset(
        [("Participaciones", 1.0, 30.0), ("Aportaciones", None, 5.0)]
    )

    monthly_df = allocations.dof_monthly_matrix(spark, source, selection={"anio": []})
    assert monthly_df.columns == [
        "mes_numero",
        "2024 | Participaciones",
        "2025 | Aportaciones",
        "2025 | Participaciones",
    ]
    assert row_multiset(monthly_df) == row_multiset(
        [(1, 1.0, 5.0, 10.0), (2, None, None, 20.0)]
    )
    assert (
        allocations.dof_monthly_matrix(
            spark, source, selection={"anio": 1999}
        ).collect()
        == []
    )


def test_chart_series_includes_null_cells_and_registers_wide_view(spark, make_source):
    source = make_source(
        **append_rows(CLEAN_TABLES, dof_asignaciones=[line(year=None, enero=0.0)])
    )
    series_df = allocations.dof_chart_series(
        spark, source, graphs={"states": ["nombre_entidad", "anio"]}
    )
    assert row_multiset(series_df.drop("chart")) == row_multiset(
        [
            ("Jalisco", 1, "2025", 35.0),
            ("Jalisco", 2, "sin dato", 0.0),
            ("Nuevo León", 1, "2025", 7.0),
            ("Nuevo León", 2, "sin dato", None),
        ]
    )
    assert spark.table("states_series").columns == [
        "nombre_entidad",
        "2025",
        "sin dato",
    ]
    assert (
        allocations.dof_chart_series(spark, source, selection={"anio": 1999}).collect()
        == []
    )


def test_cross_filter_applies_to_all_charts_except_source_chart(
    spark, marts, make_source
):
    for job_args in (marts, (spark, make_source(**CLEAN_TABLES))):
        rows = allocations.dof_cross_filter(
            *job_args, picked_in="dof_monthly_series", picks=[3]
        ).collect()
        assert (
            sum(row.total for row in rows if row.chart == "dof_monthly_series") == 42.0
        )
        assert {row.total for row in rows if row.chart != "dof_monthly_series"} == {
            7.0,
            None,
        }
        assert ("dof_heading", 1, "Nuevo León", None) in rows


def test_month_filter_works_before_unpivot(spark, marts, make_source):
    january = {"mes_nombre": "enero"}
    expected = row_multiset(
        [
            (1, "Fondo Uno", "Participaciones", 10.0),
            (2, "Fondo Dos", "Aportaciones", 5.0),
        ]
    )
    assert (
        row_multiset(
            allocations.dof_by_fund(
                spark, make_source(**CLEAN_TABLES), selection=january
            )
        )
        == expected
    )
    assert row_multiset(allocations.dof_by_fund(*marts, january)) == expected
