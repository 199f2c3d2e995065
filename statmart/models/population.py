"""Population census models.

State and municipal figures come from the publisher's own total rows. They are never aggregated from
finer-grained areas, because several indicators are ratios and values for small areas are suppressed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.columns import (
    columns_except,
    pack_columns,
    string_array_literal,
)
from statmart.functions.geography import level_from_zeros, municipality_key
from statmart.functions.keys import surrogate_key
from statmart.functions.text import trim
from statmart.models.catalogs import with_municipality_name, with_state_name
from statmart.operators.joins import lookup_join
from statmart.operators.reshape import get_measure_columns, explode_named_array
from statmart.operators.selection import filter_by_selection
from statmart.operators.sizing import broadcast_if_small
from statmart.sources.seeds import inline_table

# Maps raw string columns to their staging names.
_CODE_COLUMNS = {
    "entidad": "cve_ent",
    "mun": "cve_mun",
    "loc": "cve_loc",
    "ageb": "cve_ageb",
    "mza": "cve_mza",
}
_TEXT_COLUMNS = {
    **_CODE_COLUMNS,
    "nom_ent": "nombre_entidad",
    "nom_mun": "nombre_municipio",
    "nom_loc": "nombre_localidad",
    "cvegeo": "cvegeo",
}

AREA_CODES = tuple(_CODE_COLUMNS.values())
STATE_KEY = "censo_poblacion_ent_sk"
MUNICIPAL_KEY = "censo_poblacion_mun_sk"
IDENTIFIERS = (
    STATE_KEY,
    MUNICIPAL_KEY,
    "id_fuente",
    "anio",
    *_TEXT_COLUMNS.values(),
    "nivel_geografico",
)

RepartitionFn = Callable[[DataFrame], DataFrame] | None
"""An optional shuffle and sort, applied to the unpivoted rows before the large description strings are added."""


def clean_census(raw: DataFrame) -> DataFrame:
    """Trim codes and names and derive each row's geographic level."""
    trimmed_cols = {raw_col: trim(raw_col) for raw_col in _TEXT_COLUMNS}
    return raw.select(
        F.col("id").alias("id_fuente"),
        "anio",
        *(
            trimmed_cols[raw_col].alias(staged_col)
            for raw_col, staged_col in _TEXT_COLUMNS.items()
        ),
        level_from_zeros(*(trimmed_cols[code_col] for code_col in _CODE_COLUMNS)).alias(
            "nivel_geografico"
        ),
        columns_except(["id", "anio", *_TEXT_COLUMNS]),
    )


def state_totals(raw: DataFrame) -> DataFrame:
    """Return the cleaned state totals with a surrogate key on year and state."""
    key = surrogate_key("anio", "cve_ent").alias(STATE_KEY)
    return _select_level_totals(raw, "entidad", F.col("mun").contains("000")).select(
        key, "*"
    )


def municipal_totals(raw: DataFrame) -> DataFrame:
    """Return the cleaned municipal totals with a surrogate key on year, state and municipality."""
    key = surrogate_key("anio", "cve_ent", "cve_mun").alias(MUNICIPAL_KEY)
    return _select_level_totals(raw, "municipio", F.col("loc").contains("0000")).select(
        key, "*"
    )


def state_fact(
    totals: DataFrame,
    indicators: DataFrame,
    states: DataFrame,
    distribute: RepartitionFn = None,
) -> DataFrame:
    """Return one labelled row per state total and non-null measure. State names come from the dimension."""
    measures = sorted(get_measure_columns(totals, IDENTIFIERS))
    areas = with_state_name(
        totals.select("anio", "cve_ent", pack_columns(measures).alias("valor")), states
    )
    return _unpivot_indicators(
        areas, ["anio", "cve_ent", "nombre_entidad"], measures, indicators, distribute
    )


def municipal_fact(
    totals: DataFrame,
    indicators: DataFrame,
    states: DataFrame,
    municipalities: DataFrame,
    distribute: RepartitionFn = None,
) -> DataFrame:
    """Return one labelled row per municipal total and non-null measure.

    Place names are joined before unpivoting, so the join with the municipality dimension, the only
    one that can become too large to broadcast, never shuffles the unpivoted rows.
    """
    measures = sorted(get_measure_columns(totals, IDENTIFIERS))
    areas = totals.select(
        "anio",
        "cve_ent",
        "cve_mun",
        municipality_key().alias("cvegeo_municipio"),
        pack_columns(measures).alias("valor"),
    )
    named_areas = with_municipality_name(with_state_name(areas, states), municipalities)
    id_cols = [
        "anio",
        "cve_ent",
        "nombre_entidad",
        "cve_mun",
        "nombre_municipio",
        "cvegeo_municipio",
    ]
    return _unpivot_indicators(named_areas, id_cols, measures, indicators, distribute)


def _select_level_totals(
    raw: DataFrame, level: str, has_zero_code: Column
) -> DataFrame:
    """Return the cleaned rows for one geographic level.

    The level implies `has_zero_code`, but that predicate is on the raw code and can be pushed down to the
    scan, where Parquet dictionary filtering skips the many row groups that contain no such total.
    """
    return filter_by_selection(
        clean_census(raw.filter(has_zero_code)), nivel_geografico=level
    )


def _unpivot_indicators(
    areas: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    indicators: DataFrame,
    distribute: RepartitionFn,
) -> DataFrame:
    """Unpivot the packed measures and add indicator names and descriptions.

    Until `distribute` has run, indicators are identified only by position in `measures`, which must be sorted.
    """
    # Totals are a small, skewed subset of the census. Rebalancing spreads the unpivot evenly across tasks,
    # and lets a sorted write sample the shuffle output instead of scanning the census twice.
    unpivoted = explode_named_array(
        areas.hint("rebalance"), "valor", measures, "_name", position="indicador"
    ).drop("_name")
    unpivoted = distribute(unpivoted) if distribute else unpivoted
    # Joining the descriptions would lose the sort order, and re-sorting would buffer a description for every row.
    indicator_name = F.element_at(string_array_literal(measures), F.col("indicador"))
    descriptions = F.element_at(
        _build_description_array(measures, indicators), F.col("indicador")
    )
    return unpivoted.select(
        *id_cols, indicator_name.alias("indicador"), F.inline(descriptions), "valor"
    )


def _build_description_array(measures: Sequence[str], indicators: DataFrame) -> Column:
    """Build an array of each measure's descriptions from the dimension, with one null `descripcion` if unmatched.

    The array has one element per measure column, regardless of the census row count.
    """
    indexed_measures = inline_table(
        indicators.sparkSession, enumerate(measures), "number int, indicador string"
    )
    joined = lookup_join(
        indexed_measures,
        broadcast_if_small(indicators),
        {"nombre_columna": "indicador"},
        ["descripcion"],
    )
    matches = joined.groupBy("number").agg(
        F.collect_list(F.struct("descripcion")).alias("matches")
    )
    return matches.agg(
        F.sort_array(F.collect_list(F.struct("number", "matches")))["matches"]
    ).scalar()
