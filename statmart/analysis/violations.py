"""Data quality checks that return the failing rows and values to fix. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.geography import ECONOMIC_LEVELS, POPULATION_LEVELS
from statmart.functions.industry import SCIAN
from statmart.models.economic import GRAIN
from statmart.operators.joins import find_orphans
from statmart.operators.quality import (
    find_missing_values,
    find_duplicate_keys,
    find_unaccepted_values,
)
from statmart.operators.reshape import union_with_label
from statmart.operators.selection import Selection, filter_by_selection
from statmart.plans.lineage import TableRegistry

ACCEPTED_LEVELS = {
    "fct_censo_economico": {
        "nivel_scian": SCIAN.levels,
        "nivel_geografico": ECONOMIC_LEVELS,
    },
    "dim_scian": {"nivel": SCIAN.levels},
}

_ACTIVITY_FOREIGN_KEY = {
    "key": ["codigo_actividad"],
    "parent": "dim_scian",
    "parent_key": "codigo",
}
_MUNICIPALITY_FOREIGN_KEY = {
    "key": ["cve_ent", "cve_mun"],
    "parent": "dim_municipios",
    "parent_key": "cvegeo",
}
_MUNICIPAL_AND_BELOW_FILTER = {"nivel_geografico": POPULATION_LEVELS[2:]}
CENSUS_RELATIONSHIPS = {
    "ce_activity": {"child": "stg_ce__datos", **_ACTIVITY_FOREIGN_KEY},
    "ce_municipality": {"child": "stg_ce__datos", **_MUNICIPALITY_FOREIGN_KEY},
    "cp_municipality": {
        "child": "stg_cp__datos",
        "selection": _MUNICIPAL_AND_BELOW_FILTER,
        **_MUNICIPALITY_FOREIGN_KEY,
    },
}


def check_not_null(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    model: str = "stg_ce__datos",
    required: Sequence[str] = ("anio", "nivel_geografico", "codigo_actividad"),
    row_id: str = "id_fuente",
    context: Sequence[str] = ("cve_ent", "cve_mun"),
) -> DataFrame:
    """Return one row for each null value in a model's required columns."""
    violations_df = find_missing_values(
        TableRegistry(spark, source, warehouse)[model], required, [row_id, *context]
    )
    return violations_df.select(row_id, "column_name", *context)


def check_unique(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    model: str = "fct_censo_economico",
    key: Sequence[str] = GRAIN,
) -> DataFrame:
    """List the keys that a model holds more than once, whatever the other columns say."""
    return find_duplicate_keys(TableRegistry(spark, source, warehouse)[model], key)


def check_accepted_values(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    accepted: Mapping[str, Mapping[str, Sequence]] = ACCEPTED_LEVELS,
) -> DataFrame:
    """List the values that are not in `accepted` for each model and column, with their counts."""
    tables = TableRegistry(spark, source, warehouse)
    return union_with_label(
        {
            model: find_unaccepted_values(tables[model], values_by_column)
            for model, values_by_column in accepted.items()
        },
        "model",
    )


def check_relationships(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    relations: Mapping[str, Mapping[str, Any]] = CENSUS_RELATIONSHIPS,
) -> DataFrame:
    """List rows whose foreign key is missing from its dimension, by default for activities and municipalities.

    `relations` maps each relationship name to the keyword arguments for `find_orphan_keys`.
    """
    tables = TableRegistry(spark, source, warehouse)
    return union_with_label(
        {
            name: find_orphan_keys(tables, **relation)
            for name, relation in relations.items()
        },
        "relation",
    )


def find_orphan_keys(
    tables: TableRegistry,
    child: str,
    key: Sequence[str],
    parent: str,
    parent_key: str,
    selection: Selection | None = None,
    row_id: str = "id_fuente",
) -> DataFrame:
    """Return the id and `missing_key` of each selected child row whose foreign key is not in the parent table.

    The `key` columns are concatenated. If any of them is null, the key is null and the row is not a violation.
    """
    child_df = filter_by_selection(tables[child], **(selection or {})).select(
        row_id, F.concat(*key).alias("missing_key")
    )
    return find_orphans(child_df, "missing_key", tables[parent], parent_key)
