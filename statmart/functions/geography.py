"""Geographic levels and keys. Both censuses publish totals as rows identified by sentinel codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column
from statmart.functions.text import trim

# Levels from coarsest to finest: country, state, municipality, locality, tract, block.
POPULATION_LEVELS = ("nacional", "entidad", "municipio", "localidad", "ageb", "manzana")
ECONOMIC_LEVELS = POPULATION_LEVELS[:3]


def level_from_blanks(state: ColumnLike, municipality: ColumnLike) -> Column:
    """Derive the geographic level of an economic census row, where blank raw codes indicate a total.

    A null code is treated as unknown rather than blank. Returns null if either code is null or if a
    municipality has no state.
    """
    has_state = trim(state) != ""
    has_municipality = trim(municipality) != ""
    return (
        F.when(has_state & has_municipality, "municipio")
        .when(has_state & ~has_municipality, "entidad")
        .when(~has_state & ~has_municipality, "nacional")
    )


def level_from_zeros(
    state: ColumnLike,
    municipality: ColumnLike,
    locality: ColumnLike,
    tract: ColumnLike,
    block: ColumnLike,
) -> Column:
    """Derive the geographic level of a population census row from trimmed codes, where zeros indicate a total.

    Rows that match no total pattern default to the block level, even if their codes are null.
    """
    all_states = as_column(state) == "00"
    all_municipalities = as_column(municipality) == "000"
    all_localities = as_column(locality) == "0000"
    all_tracts = as_column(tract) == "0000"
    all_blocks = as_column(block) == "000"
    rollup_level = F.when(all_tracts & all_localities, "municipio").when(
        all_tracts, "localidad"
    )
    return (
        F.when(all_states, "nacional")
        .when(all_municipalities & all_localities, "entidad")
        .when(all_blocks, rollup_level.otherwise("ageb"))
        .otherwise("manzana")
    )


def municipality_key(
    state: ColumnLike = "cve_ent", municipality: ColumnLike = "cve_mun"
) -> Column:
    """Build a nationally unique municipality join key. It is null if either code is null, so totals never match."""
    return F.concat(state, municipality)
