"""The labelled, long-format dataset queried by the economic census dashboard.

Sums include every size band, the all-sizes rows and any duplicates. Rows are grouped by label, so
different codes with the same label are aggregated together.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.dashboards.base import Dashboard, Filter
from statmart.functions.columns import pack_columns, string_array_literal
from statmart.functions.industry import SCIAN
from statmart.functions.keys import label_codes
from statmart.functions.presence import (
    any_bit_set,
    non_null_bitmasks,
    filter_by_bitmasks,
)
from statmart.models.catalogs import with_municipality_name, with_state_name
from statmart.models.economic import FACT_IDENTIFIERS
from statmart.operators.joins import lookup_join
from statmart.operators.reshape import get_measure_columns, explode_named_array
from statmart.operators.selection import (
    Selection,
    get_facet_values,
    filter_by_selection,
)
from statmart.operators.sizing import broadcast_if_small
from statmart.plans.lineage import TableRegistry

FACT_TABLE = "fct_censo_economico"
DIMENSION_TABLES = (
    "dim_entidades",
    "dim_municipios",
    "dim_scian",
    "dim_ce_indicadores",
)

# Dimension columns of each dataset row. The indicator and value columns come after these.
ROW_COLUMNS = (
    "anio",
    "nivel_geografico",
    "cve_ent",
    "nombre_entidad",
    "cve_mun",
    "nombre_municipio",
    "codigo_actividad",
    "descripcion_actividad",
    "nivel_scian",
    "codigo_sector",
    "descripcion_sector",
)

_KEY_COLUMNS_BY_LABEL = {
    "nombre_entidad": ["cve_ent"],
    "nombre_municipio": ["cve_ent", "cve_mun"],
    "descripcion_actividad": ["codigo_actividad"],
    "descripcion_sector": ["codigo_sector"],
}
_INDICATOR_COLUMN = "descripcion_corta"
_MAX_PUSHDOWN_STATES = 100


class EconomicDashboard(Dashboard):
    """Runs queries on the long-format dataset directly against the wide fact table.

    Spark cannot prune an unpivot or eliminate an unused lookup join by itself. Each query therefore
    reads only the measures with the selected labels, joins only the dimensions it displays or filters
    on, and aggregates before unpivoting.
    """

    filters = (
        Filter("anio", default=(2024,)),
        Filter("nivel_geografico", default=("municipio",), single_choice=True),
        Filter(
            "nombre_entidad",
            default=("Jalisco",),
            single_choice=True,
            parent="nivel_geografico",
        ),
        Filter("descripcion_corta", default=("Clave de la unidad económica",)),
        Filter("nivel_scian", default=("1. Sector",), single_choice=True),
        Filter("nombre_municipio", parent="nombre_entidad"),
        Filter("descripcion_sector"),
    )

    def __init__(self, tables: TableRegistry, aggregate: str = "sum"):
        super().__init__(aggregate)
        self._tables = tables

    @cached_property
    def measures(self) -> list[str]:
        return get_measure_columns(self._tables[FACT_TABLE], FACT_IDENTIFIERS)

    def dataset(self, indicators: Sequence[str] | None = None) -> DataFrame:
        """Unpivot the given indicators (all by default) into one labelled row per fact row and non-null measure."""
        measures = list(dict.fromkeys(indicators or self.measures))
        if unknown := sorted(set(measures) - set(self.measures)):
            raise ValueError(f"the economic census has no indicator {unknown}")
        code_columns = [
            column for column in ROW_COLUMNS if column not in _KEY_COLUMNS_BY_LABEL
        ]
        packed_df = self._labelled(
            self._scan({}).select(*code_columns, pack_columns(measures).alias("valor")),
            ROW_COLUMNS,
        )
        labels, units = zip(*(self._described[name] for name in measures))
        return explode_named_array(
            packed_df, "valor", measures, "indicador", position="position"
        ).select(
            *ROW_COLUMNS,
            F.element_at(string_array_literal(labels), F.col("position")).alias(
                _INDICATOR_COLUMN
            ),
            F.element_at(string_array_literal(units), F.col("position")).alias(
                "unidad_indicador"
            ),
            "indicador",
            "valor",
        )

    def sums(self, keys: Sequence[str], active_filters: Selection) -> DataFrame:
        labels = {name: label for name, (label, _) in self._described.items()}
        if selected_labels := active_filters.get(_INDICATOR_COLUMN):
            labels = {
                name: label
                for name, label in labels.items()
                if label is not None and label in selected_labels
            }
        if not labels:
            empty_df = self.dataset(self.measures[:1]).limit(0)
            return empty_df.groupBy(*keys).agg(
                self.aggregate.of("valor").alias("total")
            )

        partials_df = self._cells(
            keys, active_filters, self.aggregate.partials(labels).alias("valor")
        )
        long_df = explode_named_array(
            partials_df, "valor", list(labels.values()), _INDICATOR_COLUMN
        )
        return long_df.groupBy(*keys).agg(self.aggregate.merged("valor").alias("total"))

    def options(self, selection: Selection | None = None) -> DataFrame:
        """Return `filter_name` and `option_value` for every filter option with at least one non-null measure."""
        scopes = self.option_scopes(selection)
        del scopes[_INDICATOR_COLUMN]
        bitmasks_df = self._cells(
            list(scopes), {}, non_null_bitmasks(self.measures).alias("filled")
        )
        bitmasks_df = bitmasks_df.filter(any_bit_set("filled"))
        dimension_options_df = get_facet_values(
            bitmasks_df, {name: (name, scope) for name, scope in scopes.items()}
        )
        labels = filter_by_bitmasks(
            string_array_literal(label for label, _ in self._described.values()),
            "filled",
        )
        indicator_options_df = (
            bitmasks_df.select("filled")
            .distinct()
            .select(F.lit(_INDICATOR_COLUMN), F.explode(labels))
        )
        return dimension_options_df.union(indicator_options_df.distinct()).toDF(
            "filter_name", "option_value"
        )

    @cached_property
    def _industries(self) -> DataFrame:
        return broadcast_if_small(self._tables["dim_scian"])

    @cached_property
    def _described(self) -> dict[str, tuple[str | None, str | None]]:
        """Map each measure to its short label and unit. Collects at most one row per fact table column."""
        is_measure = F.array_contains(
            string_array_literal(self.measures), F.col("nombre_columna")
        )
        indicators_df = self._tables["dim_ce_indicadores"].filter(is_measure)
        metadata = {
            row[0]: row[1:]
            for row in indicators_df.select(
                "nombre_columna", "descripcion_corta", "unidad"
            ).collect()
        }
        return {name: metadata.get(name, (None, None)) for name in self.measures}

    def _cells(
        self, keys: Sequence[str], active_filters: Selection, aggregate: Column
    ) -> DataFrame:
        """Filter the wide fact table and pre-aggregate it to a grain at least as fine as `keys`.

        Labels used in filters are joined before the aggregation, and display-only labels after it.
        The state dimension is always joined, because a state with two spellings is counted twice.
        """
        row_filters = {
            column: values
            for column, values in active_filters.items()
            if column != _INDICATOR_COLUMN
        }
        post_agg_labels = {
            key: codes
            for key, codes in _KEY_COLUMNS_BY_LABEL.items()
            if key in keys and key not in active_filters
        }
        pre_agg_labels = {"nombre_entidad", *row_filters}.difference(post_agg_labels)
        filtered_df = filter_by_selection(
            self._labelled(self._scan(active_filters), pre_agg_labels), **row_filters
        )
        grain = dict.fromkeys(
            column
            for key in keys
            if key != _INDICATOR_COLUMN
            for column in post_agg_labels.get(key, [key])
        )
        return self._labelled(
            filtered_df.groupBy(*grain).agg(aggregate), post_agg_labels
        )

    def _scan(self, active_filters: Selection) -> DataFrame:
        """Read the fact table, push down filters where possible and map industry levels to display names.

        Filters are rewritten on the table's code columns to allow partition pruning and file skipping if it is stored.
        """
        selected_levels = active_filters.get("nivel_scian", ())
        pushdown_filters = {
            column: active_filters[column]
            for column in ("anio", "nivel_geografico")
            if column in active_filters
        }
        pushdown_filters["nivel_scian"] = [
            level
            for level, label in SCIAN.level_labels.items()
            if label in selected_levels
        ]
        fact_df = self._tables[FACT_TABLE]
        if "nombre_entidad" in active_filters and self._tables.is_stored(FACT_TABLE):
            states_df = filter_by_selection(
                self._tables["dim_entidades"],
                nombre_entidad=active_filters["nombre_entidad"],
            )
            state_rows = states_df.take(_MAX_PUSHDOWN_STATES + 1)
            if len(state_rows) <= _MAX_PUSHDOWN_STATES:
                pushdown_filters["cve_ent"] = [state.cve_ent for state in state_rows]
        return filter_by_selection(fact_df, **pushdown_filters).withColumn(
            "nivel_scian", label_codes("nivel_scian", SCIAN.level_labels)
        )

    def _labelled(self, df: DataFrame, label_columns: Collection[str]) -> DataFrame:
        """Join the requested geographic and industry labels from their dimension tables."""
        if "nombre_entidad" in label_columns:
            df = with_state_name(df, self._tables["dim_entidades"])
        if "descripcion_sector" in label_columns:
            df = lookup_join(
                df,
                self._industries,
                {"codigo": "codigo_sector"},
                ["descripcion_sector"],
            )
        if "descripcion_actividad" in label_columns:
            activity_label = F.col("descripcion").alias("descripcion_actividad")
            df = lookup_join(
                df, self._industries, {"codigo": "codigo_actividad"}, [activity_label]
            )
        if "nombre_municipio" in label_columns:
            df = with_municipality_name(df, self._tables["dim_municipios"])
        return df
