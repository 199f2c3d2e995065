"""Read-only, parameterised SQL over the marts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from statmart.plans.lineage import MODELS, TableRegistry, mart_table_name
from statmart.sources.measures import POPULATION_MEASURES
from statmart.sources.warehouse import Warehouse

# Each municipality's share of the state value for one population indicator.
STATE_SHARE_SQL = """
SELECT town.cve_ent, town.cve_mun, town.nombre_municipio, town.valor, state.state_value,
       try_divide(town.valor, state.state_value) AS share
FROM fct_censo_poblacion_municipio AS town
LEFT JOIN (
    SELECT cve_ent, max(valor) AS state_value
    FROM fct_censo_poblacion_entidad
    WHERE anio = :anio AND indicador = :indicador
    GROUP BY cve_ent
) AS state ON state.cve_ent = town.cve_ent
WHERE town.anio = :anio AND town.indicador = :indicador
"""

POPULATION_2020_PARAMS = {"anio": 2020, "indicador": "pobtot"}

# Schemas that warehouses publish to. All warehouses in a session share these names in the session catalog.
_WAREHOUSE_SCHEMAS = ("mart", "audit", "model", "dashboard")

# Match string literals and comments first so that their contents are not mistaken for table references.
_TABLE_REFERENCE_PATTERN = re.compile(
    rf"""
    \br'[^']*' | \br"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | --[^\n]* | /\*.*?\*/
    | (?<![\w.`]) (?:`?spark_catalog`?\s*\.\s*)?
      `?(?P<schema>{"|".join(_WAREHOUSE_SCHEMAS)})`? \s*\.\s* `?(?P<table>[a-z_]\w*)`?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def query_marts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    sql: str = STATE_SHARE_SQL,
    parameters: Mapping[str, Any] = POPULATION_2020_PARAMS,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Run a read-only SQL query against the models and stored tables it references.

    A model, referenced as ``dim_scian`` or ``mart.dim_scian``, is read from `warehouse` if stored there and
    otherwise derived from `source`. Any other stored table, such as ``audit.fact_checks``, must be in `warehouse`.
    `parameters` are bound to the ``:name`` markers, never interpolated into the SQL. `indicators` lists the
    population measures the query needs, so that the rest are pruned from derived facts; the default query
    needs only its own indicator.

    Anything other than a single query is rejected. This guards against mistakes but is not access control: a
    query can still read anything the session can.
    """
    validate_read_only_query(spark, sql)
    if indicators is None and sql == STATE_SHARE_SQL:
        indicators = [parameters.get("indicador")]
    sql = _TABLE_REFERENCE_PATTERN.sub(
        lambda found: _resolve_table_reference(spark, warehouse, found), sql
    )
    referenced_models = MODELS.keys() & set(re.findall(r"\w+", sql.lower()))

    required_measures = set(POPULATION_MEASURES).intersection(indicators or ())
    pruned_measures = (
        set(POPULATION_MEASURES) - required_measures if required_measures else ()
    )
    tables = TableRegistry(spark, source, warehouse, unread=pruned_measures)
    for name in referenced_models:
        tables.expose(name)
    try:
        return spark.sql(sql, args=dict(parameters))
    finally:
        if pruned_measures:
            # Re-register the full models under the same names. The analyzed query still uses the pruned ones.
            full_tables = TableRegistry(spark, source, warehouse)
            for name in referenced_models:
                full_tables.expose(name)


def _resolve_table_reference(
    spark: SparkSession, warehouse: str | None, found: re.Match
) -> str:
    """Resolve a schema-qualified reference to this call's table, never to one from another warehouse."""
    if not found["schema"]:
        return found[0]
    schema = found["schema"].lower()
    table = found["table"].lower()
    qualified_name = f"{schema}.{table}"
    if table in MODELS and qualified_name == mart_table_name(table):
        return table
    is_attached = bool(warehouse) and Warehouse(spark, warehouse).attach(qualified_name)
    if not is_attached and spark.catalog.tableExists(qualified_name):
        raise LookupError(
            f"{qualified_name} is not published in the warehouse given ({warehouse})"
        )
    return found[0]


def validate_read_only_query(spark: SparkSession, sql: str) -> None:
    """Raise `ValueError` unless Spark parses `sql` as a single query, which rules out all writes."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            sql.strip().removesuffix(";")
        )
    except ParseException as error:
        raise ValueError(
            f"only a single read-only query is accepted: {error}"
        ) from error
