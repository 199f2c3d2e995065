"""Chart queries for the economic census dashboard.

The default selection is the number of establishments per sector in Jalisco's municipalities in
2024. Charts read the marts from `warehouse`, or derive them from `source` if they are not stored.
Jobs that accept `aggregate` can use ``min``, ``max``, ``count`` or ``avg`` instead of the sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.concurrency import run_concurrently
from statmart.dashboards.base import (
    PAGE_SIZE,
    Chart,
    build_chart_table,
    concat_ordered,
    over,
)
from statmart.dashboards.economic_data import (
    DIMENSION_TABLES,
    FACT_TABLE,
    EconomicDashboard,
)
from statmart.functions.text import as_label
from statmart.operators.ranking import paginate, get_top_rows
from statmart.operators.selection import Selection, cross_filter, search_rows
from statmart.plans.lineage import TableRegistry
from statmart.sources.warehouse import Warehouse

SECTOR_LEVEL: Selection = {"nivel_scian": "1. Sector"}
CLASS_LEVEL: Selection = {"nivel_scian": "5. Clase"}
ALL_INDICATORS: Selection = {"descripcion_corta": ()}
ALL_MUNICIPAL_RESULTS: Selection = {
    "nombre_entidad": (),
    "nivel_scian": (),
    "descripcion_corta": (),
}

HEADING = Chart(("nombre_entidad", "descripcion_corta"), limit=50, sort_by=())
CHARTS = {
    "ce_total": Chart((), limit=1),
    "ce_by_sector": Chart(("descripcion_sector",), limit=50, pinned=SECTOR_LEVEL),
    "ce_sector_summary": Chart(
        ("nivel_scian", "descripcion_sector", "descripcion_corta"),
        limit=1000,
        pinned=SECTOR_LEVEL,
    ),
    "ce_activity_detail": Chart(
        ("nivel_scian", "descripcion_actividad", "descripcion_corta"), limit=1000
    ),
    "ce_by_municipality": Chart(("nombre_municipio",), limit=200),
}


def ce_switchboard(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Register the economic census as a fully labelled, long-format temp view without materializing it.

    `indicators` lists the measure columns to read and defaults to all of them. The view omits the size
    band, so it can contain duplicate rows.
    """
    census_df = _create_dashboard(spark, source, warehouse).dataset(indicators)
    census_df.createOrReplaceTempView("ce_switchboard")
    return census_df


def ce_heading(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Build the caption: the selected state followed by up to 50 indicators that have data for it."""
    return _build_caption(
        _create_dashboard(spark, source, warehouse), over(ALL_INDICATORS, selection)
    )


def ce_total(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Return the grand total of the selected indicator, or null if no rows match.

    The sum includes both size band rows and all-sizes rows, so establishments can be double counted.
    """
    return _create_dashboard(spark, source, warehouse, aggregate).totals([], selection)


def ce_by_sector(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Rank the sectors by the selected indicator, regardless of the selected industry level."""
    return _create_dashboard(spark, source, warehouse, aggregate).chart(
        CHARTS["ce_by_sector"], selection
    )


def ce_sector_summary(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    page: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """List indicator totals by sector, largest first, 100 rows per page."""
    selection = over(ALL_INDICATORS, selection)
    summary_df = _create_dashboard(spark, source, warehouse).chart(
        CHARTS["ce_sector_summary"], selection, search
    )
    return paginate(summary_df, PAGE_SIZE, page)


def ce_activity_detail(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    page: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """Drill down to the activities at the selected industry level, 100 rows per page."""
    selection = over(CLASS_LEVEL, selection)
    detail_df = _create_dashboard(spark, source, warehouse).chart(
        CHARTS["ce_activity_detail"], selection, search
    )
    return paginate(detail_df, PAGE_SIZE, page)


def ce_by_municipality(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Rank the top 200 municipalities by the selected indicator. Those with the same name are grouped together."""
    return _create_dashboard(spark, source, warehouse, aggregate).chart(
        CHARTS["ce_by_municipality"], selection
    )


def ce_filter_options(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    search: str | None = None,
) -> DataFrame:
    """List the options for the seven filters, restricting states by geographic level and municipalities by state."""
    return search_rows(
        _create_dashboard(spark, source, warehouse).options(selection),
        ["option_value"],
        search,
    )


def ce_search(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    text: str = "CIÓN DE",
) -> DataFrame:
    """Return totals by activity and indicator where either label contains `text`, ignoring case."""
    selection = over(ALL_MUNICIPAL_RESULTS, selection)
    totals_df = _create_dashboard(spark, source, warehouse).totals(
        CHARTS["ce_activity_detail"].keys, selection
    )
    return search_rows(totals_df, ["descripcion_actividad", "descripcion_corta"], text)


def ce_cross_filter(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    sectors: int = 3,
) -> DataFrame:
    """Rank the municipalities, cross-filtered to the top `sectors` sectors as if selected in the sector chart."""
    chart = CHARTS["ce_by_municipality"]
    totals_df = _create_dashboard(spark, source, warehouse).totals(
        ["descripcion_sector", *chart.keys], selection
    )
    totals_df = totals_df.filter(F.col("descripcion_sector").isNotNull())
    total_expr = F.sum("total").alias("total")
    top_sectors_df = get_top_rows(
        totals_df.groupBy("descripcion_sector").agg(total_expr),
        CHARTS["ce_by_sector"].order,
        sectors,
    )
    filtered_df = cross_filter(totals_df, top_sectors_df, ["descripcion_sector"])
    return get_top_rows(
        filtered_df.groupBy(*chart.keys).agg(total_expr), chart.order, chart.limit
    )


def ce_dashboard_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Rebuild the economic marts, then compute all six charts for every state from the stored tables.

    The result overwrites ``dashboard.economic_charts``, which can serve any state's page
    without scanning the fact table.
    """
    tables = TableRegistry(spark, source)
    target_warehouse = Warehouse(spark, warehouse)
    run_concurrently(
        spark,
        lambda name: tables.store(name, target_warehouse),
        [FACT_TABLE, *DIMENSION_TABLES],
    )
    dashboard = EconomicDashboard(tables)
    refresh_selection = over({"nombre_entidad": ()}, selection)
    chart_dfs = dashboard.charts_for_each("nombre_entidad", CHARTS, refresh_selection)
    captions_df = _build_caption(dashboard, refresh_selection, per=["nombre_entidad"])
    return target_warehouse.replace(
        "dashboard.economic_charts",
        build_chart_table("nombre_entidad", "ce_heading", captions_df, chart_dfs),
    )


def _create_dashboard(
    spark: SparkSession, source: str, warehouse: str | None, aggregate: str = "sum"
) -> EconomicDashboard:
    return EconomicDashboard(TableRegistry(spark, source, warehouse), aggregate)


def _build_caption(
    dashboard: EconomicDashboard, selection: Selection | None, per: Sequence[str] = ()
) -> DataFrame:
    state_indicators_df = dashboard.chart(HEADING, selection, per=per)
    first_state = as_label(F.min_by("nombre_entidad", "ordinal"))
    caption = F.concat(first_state, F.lit(" -- "), concat_ordered("descripcion_corta"))
    return state_indicators_df.groupBy(*per).agg(
        F.count("*").alias("pair_count"), caption.alias("caption")
    )
