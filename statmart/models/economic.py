"""Economic census models.

The fact table stays wide so that queries read only the measures they need. It contains every geographic
level, industry level and size band: filter to one of each before summing to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.columns import columns_except
from statmart.functions.geography import level_from_blanks
from statmart.functions.industry import SCIAN
from statmart.functions.keys import surrogate_key
from statmart.functions.text import blank_to_null
from statmart.operators.joins import lookup_join
from statmart.operators.sizing import broadcast_if_small
from statmart.sources.measures import COMPACT_MEASURES

COMPACT_GRAIN = ("anio", "nivel_geografico", "cve_ent", "cve_mun", "codigo_actividad")
GRAIN = (*COMPACT_GRAIN, "id_estrato")
FACT_IDENTIFIERS = (
    "censo_economico_sk",
    *GRAIN,
    "nivel_scian",
    *(f"codigo_{level}" for level in SCIAN.levels[:-1]),
)

# Maps raw code columns to their staging names.
_CODE_COLUMNS = {
    "entidad": "cve_ent",
    "municipio": "cve_mun",
    "codigo": "codigo_actividad",
    **{
        name: name
        for name in (
            "id_estrato",
            "sector",
            "subsector",
            "rama",
            "subrama",
            "clase",
            "cvegeo",
        )
    },
}
_IDENTIFIERS = {
    "id_fuente",
    "anio",
    "nivel_geografico",
    "nivel_scian",
    *_CODE_COLUMNS.values(),
}


def clean_census(raw: DataFrame) -> DataFrame:
    """Trim the codes, convert blank codes to null and derive each row's geographic level."""
    return raw.select(
        F.col("id").alias("id_fuente"),
        "anio",
        *(
            blank_to_null(raw_col).alias(staged_col)
            for raw_col, staged_col in _CODE_COLUMNS.items()
        ),
        level_from_blanks("entidad", "municipio").alias("nivel_geografico"),
        columns_except(["id", "anio", *_CODE_COLUMNS]),
    )


def filter_all_size_totals(census: DataFrame) -> DataFrame:
    """Filter to the rows that are totals across all firm sizes."""
    return census.filter(F.col("id_estrato").isNull())


def clean_compact_census(raw: DataFrame) -> DataFrame:
    """Return the cleaned all-sizes rows with ten measures for the compact variant, which has no size bands."""
    return filter_all_size_totals(clean_census(raw)).select(
        "id_fuente",
        "anio",
        "cve_ent",
        "cve_mun",
        "codigo_actividad",
        "nivel_geografico",
        *COMPACT_MEASURES,
    )


def classify_census(census: DataFrame, activities: DataFrame) -> DataFrame:
    """Add a surrogate key and industry hierarchy columns. Rows without a catalogued activity are dropped.

    The level comes from the catalogue; the publisher's own hierarchy columns are often stale and are
    excluded.
    """
    return _classify(census, activities, GRAIN, ("subsector", "rama", "subrama"))


def classify_compact_census(census: DataFrame, activities: DataFrame) -> DataFrame:
    """Classify rows as in `classify_census`, without the size band and with the hierarchy ending at `rama`."""
    return _classify(census, activities, COMPACT_GRAIN, ("subsector", "rama"))


def uncatalogued(census: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the rows that `classify_census` drops because their activity is null or not in the catalogue."""
    return lookup_join(
        census,
        broadcast_if_small(activities),
        {"codigo": "codigo_actividad"},
        [],
        how="left_anti",
    )


def _classify(
    census: DataFrame,
    activities: DataFrame,
    grain: Sequence[str],
    levels: Sequence[str],
) -> DataFrame:
    scian_level = F.lower("clasificador").alias("nivel_scian")
    matched = lookup_join(
        census,
        broadcast_if_small(activities),
        {"codigo": "codigo_actividad"},
        [scian_level],
        how="inner",
    )
    return matched.select(
        surrogate_key(*grain).alias("censo_economico_sk"),
        *grain,
        "nivel_scian",
        SCIAN.sector_code("codigo_actividad").alias("codigo_sector"),
        *(
            SCIAN.ancestor_code("codigo_actividad", "nivel_scian", level).alias(
                f"codigo_{level}"
            )
            for level in levels
        ),
        columns_except(name for name in matched.columns if name in _IDENTIFIERS),
    )
