"""Chart queries for the federal allocations dashboard.

The default selection is Jalisco in 2025. Sums include reloaded, corrected and negative amounts.
Charts read the monthly fact table from `warehouse`, or derive it from `source` if it is not stored.
Jobs that accept `aggregate` can use ``min``, ``max``, ``count`` or ``avg`` instead of the sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.dashboards.base import (
    PAGE_SIZE,
    Chart,
    Dashboard,
    Filter,
    build_chart_table,
    concat_ordered,
    over,
)
from statmart.models.allocations import BRANCH_TYPES, build_labelled_allocations
from statmart.operators.ranking import paginate, rank_axis, get_top_rows
from statmart.operators.reshape import (
    pivot_series,
    unpivot_series,
    pivot_by_conditions,
    union_with_label,
    explode_named_array,
)
from statmart.operators.selection import (
    Selection,
    get_facet_values,
    search_rows,
    filter_by_selection,
)
from statmart.plans.lineage import TableRegistry
from statmart.sources.measures import MONTHS
from statmart.sources.seeds import inline_table
from statmart.sources.warehouse import Warehouse

FACT_TABLE = "fct_dof_asignaciones_mensuales"
_MONTH_COLUMNS = ("mes_nombre", "mes_numero")

ALL_STATES: Selection = {"nombre_entidad": ()}
ALL_STATES_AND_YEARS: Selection = {**ALL_STATES, "anio": ()}
RECENT_TRANSFERS: Selection = {
    **ALL_STATES,
    "anio": (2024, 2025),
    "tipo_ramo": ("Participaciones", "Aportaciones"),
}
SAVED_VIEWS: Mapping[str, Selection] = {
    "default": {},
    "five": {
        "nombre_entidad": (
            "Ciudad de México",
            "Guanajuato",
            "Jalisco",
            "Nuevo León",
            "Puebla",
        )
    },
    "empty": ALL_STATES,
}

HEADING_LIMIT = 50
NATIONAL_CAPTION_MIN_STATES = 6
DEFAULT_CROSS_FILTER_COUNT = 3

CHARTS = {
    "dof_by_branch_type": Chart(("tipo_ramo", "anio"), limit=50),
    "dof_monthly_series": Chart(
        ("mes_numero", "anio", "tipo_ramo"), limit=200, sort_by=("total",)
    ),
    "dof_by_state": Chart(("nombre_entidad", "tipo_ramo"), limit=50),
    "dof_by_fund": Chart(("fondo", "tipo_ramo"), limit=50),
    "dof_detail": Chart(
        ("nombre_entidad", "anio", "tipo_ramo", "fondo", "mes_numero", "mes_nombre"),
        limit=1000,
        sort_by=("anio", "mes_numero"),
    ),
}
GRAPHS = {name: chart.keys for name, chart in CHARTS.items() if name != "dof_detail"}


class AllocationsDashboard(Dashboard):
    """Aggregates the monthly fact table or, if it is not stored, the allocation lines before unpivoting their months.

    `picked` holds cross-filter values, which are applied in addition to the dashboard filters.
    """

    filters = (
        Filter("anio", default=(2025,)),
        Filter("nombre_entidad", default=("Jalisco",)),
        Filter("tipo_ramo"),
        Filter("fondo", parent="tipo_ramo"),
        Filter("mes_nombre"),
    )

    def __init__(
        self,
        tables: TableRegistry,
        aggregate: str = "sum",
        picked: Selection | None = None,
    ):
        super().__init__(aggregate)
        self._tables = tables
        self._picked = picked or {}

    def sums(self, keys: Sequence[str], active_filters: Selection) -> DataFrame:
        def apply_filters(df: DataFrame, on_month_columns: bool) -> DataFrame:
            for column, values in [*active_filters.items(), *self._picked.items()]:
                if (column in _MONTH_COLUMNS) == on_month_columns:
                    df = filter_by_selection(df, **{column: values})
            return df

        if self._tables.is_stored(FACT_TABLE):
            filtered_df = filter_by_selection(
                filter_by_selection(self._tables[FACT_TABLE], **active_filters),
                **self._picked,
            )
            return filtered_df.groupBy(*keys).agg(
                self.aggregate.of("monto").alias("total")
            )
        allocations_df = build_labelled_allocations(
            self._tables["fct_asignaciones_federales"], self._tables["dim_entidades"]
        )
        grouped = apply_filters(allocations_df, on_month_columns=False).groupBy(
            *(key for key in keys if key not in _MONTH_COLUMNS)
        )
        monthly_df = explode_named_array(
            grouped.agg(self.aggregate.partials(MONTHS).alias("monto")),
            "monto",
            MONTHS,
            *_MONTH_COLUMNS,
        )
        return (
            apply_filters(monthly_df, on_month_columns=True)
            .groupBy(*keys)
            .agg(self.aggregate.merged("monto").alias("total"))
        )

    def options(self, selection: Selection | None = None) -> DataFrame:
        """Return the options for every filter as `filter_name` and `option_value` rows."""
        facets = {
            name: (name, scope) for name, scope in self.option_scopes(selection).items()
        }
        return get_facet_values(self._tables[FACT_TABLE], facets).toDF(
            "filter_name", "option_value"
        )

    def states_in(self, selections: Mapping[str, Selection]) -> DataFrame:
        """Return the distinct `nombre_entidad` values for each named `selection`."""
        facets = {
            name: ("nombre_entidad", self.active_filters(selection))
            for name, selection in selections.items()
        }
        return get_facet_values(self._tables[FACT_TABLE], facets).toDF(
            "selection", "nombre_entidad"
        )


def dof_heading(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selections: Mapping[str, Selection] = SAVED_VIEWS,
) -> DataFrame:
    """Build the caption for each named selection: its state names, or 'Nacional' for six or more states."""
    states_df = _create_dashboard(spark, source, warehouse).states_in(selections)
    top_states_df = get_top_rows(
        states_df, ["nombre_entidad"], HEADING_LIMIT, per=["selection"]
    )
    captions_df = top_states_df.groupBy("selection").agg(
        F.count("*").alias("state_count"), _build_caption()
    )
    selection_names_df = inline_table(
        spark, [[name] for name in selections], "selection string"
    )
    return selection_names_df.join(captions_df, "selection", "left").fillna(
        {"state_count": 0, "caption": ""}
    )


def dof_by_branch_type(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Sum the selected allocations by budget branch type and year, largest first."""
    return _create_dashboard(spark, source, warehouse, aggregate).chart(
        CHARTS["dof_by_branch_type"], selection
    )


def dof_monthly_series(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Sum the selected allocations by month, year and budget branch type."""
    return _create_dashboard(spark, source, warehouse, aggregate).chart(
        CHARTS["dof_monthly_series"], selection
    )


def dof_by_state(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Return the top 50 totals by state and budget branch type, ranking each state on those rows only."""
    chart_df = _create_dashboard(spark, source, warehouse).chart(
        CHARTS["dof_by_state"], over(ALL_STATES, selection)
    )
    return rank_axis(
        chart_df, "nombre_entidad", "total", total="state_total", rank="state_rank"
    )


def dof_by_fund(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Rank the top 50 funds by amount allocated to the selected states, grouping by fund name across annexes."""
    return _create_dashboard(spark, source, warehouse, aggregate).chart(
        CHARTS["dof_by_fund"], selection
    )


def dof_detail(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    page: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """List the selected allocations by fund and month in chronological order, 100 rows per page."""
    detail_df = _create_dashboard(spark, source, warehouse).chart(
        CHARTS["dof_detail"], selection, search
    )
    return paginate(detail_df, PAGE_SIZE, page)


def dof_detail_page(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    page: int = 2,
) -> DataFrame:
    """Fetch one page of the detail table. The sort order has no ties, so pages neither overlap nor skip rows."""
    return dof_detail(
        spark, source, warehouse, over(RECENT_TRANSFERS, selection), page
    ).drop("page_no")


def dof_filter_options(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    branch_types: Sequence[str] = ("Aportaciones",),
    search: str | None = None,
) -> DataFrame:
    """List the options for the five filters, restricting funds to the given `branch_types`."""
    options_df = _create_dashboard(spark, source, warehouse).options(
        {"tipo_ramo": branch_types}
    )
    return search_rows(options_df, ["option_value"], search)


def dof_series_matrix(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Pivot the allocations for plotting: one row per state and month, one column per branch type."""
    branch_type = F.col("tipo_ramo")
    series_conditions = {
        "participaciones": branch_type == BRANCH_TYPES[28],
        "aportaciones": branch_type == BRANCH_TYPES[33],
        "provisiones": branch_type == BRANCH_TYPES[23],
        "otros": ~branch_type.isin(*BRANCH_TYPES.values()),
        "sin_tipo": branch_type.isNull(),
    }
    axis_columns = ["nombre_entidad", "anio", "mes_numero"]
    totals_df = _create_dashboard(spark, source, warehouse).totals(
        [*axis_columns, "tipo_ramo"], over(ALL_STATES_AND_YEARS, selection)
    )
    return pivot_by_conditions(totals_df, axis_columns, series_conditions, "total")


def dof_yearly_matrix(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Pivot the branch type chart for plotting: one row per type, one column per selected year that has data."""
    chart_df = dof_by_branch_type(spark, source, warehouse, selection, aggregate)
    return pivot_series(chart_df, "tipo_ramo", ["anio"], "total")


def dof_monthly_matrix(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    aggregate: str = "sum",
) -> DataFrame:
    """Pivot the monthly series for plotting: one row per month, one column per year and branch type that has data."""
    monthly_df = dof_monthly_series(spark, source, warehouse, selection, aggregate)
    return pivot_series(monthly_df, "mes_numero", ["anio", "tipo_ramo"], "total")


def dof_chart_series(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    graphs: Mapping[str, Sequence[str]] = GRAPHS,
) -> DataFrame:
    """Pivot all allocations into one table per graph, with a column for each series present in the data.

    `graphs` maps each name to its axis column followed by its series columns. Each wide table is registered as the
    temp view ``<name>_series``. The result is the union of all tables in long format, including empty cells.
    """
    dashboard = _create_dashboard(spark, source, warehouse)
    long_dfs = {}
    for name, (axis_column, *series_columns) in graphs.items():
        totals_df = dashboard.totals(
            [axis_column, *series_columns], over(ALL_STATES_AND_YEARS, selection)
        )
        wide_df = pivot_series(totals_df, axis_column, series_columns, "total")
        wide_df.createOrReplaceTempView(f"{name}_series")
        long_dfs[name] = unpivot_series(wide_df)
    return union_with_label(long_dfs, "chart")


def dof_cross_filter(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
    picked_in: str = "dof_by_fund",
    picks: Sequence | None = None,
) -> DataFrame:
    """Compute all six charts for all states, using the values selected in one chart to cross-filter the other five.

    `picks` are axis values of the `picked_in` chart and default to the three with the largest totals. An
    empty list disables cross-filtering.
    """
    if picked_in not in CHARTS:
        raise ValueError(
            f"nothing can be picked in {picked_in!r}; the charts are {list(CHARTS)}"
        )
    tables = TableRegistry(spark, source, warehouse)
    selection = over(ALL_STATES, selection)
    axis_column = CHARTS[picked_in].keys[0]
    base_dashboard = AllocationsDashboard(tables)
    if picks is None:
        axis_totals_df = base_dashboard.totals([axis_column], selection).dropna(
            subset=axis_column
        )
        picks = [
            row[axis_column]
            for row in get_top_rows(
                axis_totals_df, ["-total", axis_column], DEFAULT_CROSS_FILTER_COUNT
            ).collect()
        ]
    filtered_dashboard = AllocationsDashboard(tables, picked={axis_column: picks})

    states_df = get_top_rows(
        filtered_dashboard.totals(["nombre_entidad"], selection),
        ["nombre_entidad"],
        HEADING_LIMIT,
    )
    heading_df = states_df.agg(_build_caption()).selectExpr(
        "1L AS ordinal", "caption AS label", "double(NULL) AS total"
    )
    chart_dfs = {"dof_heading": heading_df}
    for name, chart in CHARTS.items():
        dashboard = base_dashboard if name == picked_in else filtered_dashboard
        chart_dfs[name] = dashboard.chart(chart, selection).select(
            "ordinal", chart.label(), "total"
        )
    return union_with_label(chart_dfs, "chart")


def dof_dashboard_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selection: Selection | None = None,
) -> DataFrame:
    """Rebuild the monthly fact table, then compute all six charts for every state from the stored table.

    The result overwrites ``dashboard.allocation_charts``. Each state's caption is its name.
    """
    tables = TableRegistry(spark, source)
    target_warehouse = Warehouse(spark, warehouse)
    tables.store(FACT_TABLE, target_warehouse)
    dashboard = AllocationsDashboard(tables)
    refresh_selection = over(ALL_STATES, selection)
    chart_dfs = dashboard.charts_for_each("nombre_entidad", CHARTS, refresh_selection)
    captions_df = dashboard.totals(["nombre_entidad"], refresh_selection).withColumn(
        "caption", F.col("nombre_entidad")
    )
    return target_warehouse.replace(
        "dashboard.allocation_charts",
        build_chart_table("nombre_entidad", "dof_heading", captions_df, chart_dfs),
    )


def _create_dashboard(
    spark: SparkSession, source: str, warehouse: str | None, aggregate: str = "sum"
) -> AllocationsDashboard:
    return AllocationsDashboard(TableRegistry(spark, source, warehouse), aggregate)


def _build_caption() -> Column:
    state_names = concat_ordered("nombre_entidad")
    return (
        F.when(F.count("*") >= NATIONAL_CAPTION_MIN_STATES, "Nacional")
        .otherwise(state_names)
        .alias("caption")
    )
