"""Federal fund allocations from the official gazette: one line per year, branch, annex, fund and state.

These models retain reloaded and corrected lines; `get_latest_lines` selects the current version. Every
function here except `funds` and `get_latest_lines` also accepts a streaming DataFrame of lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import columns_except
from statmart.functions.dates import parse_date
from statmart.functions.keys import label_codes, surrogate_key
from statmart.functions.text import normalize_name, trim
from statmart.models.catalogs import with_state_name
from statmart.models.states import COMPACT_STATE_CODES
from statmart.operators.ranking import first_per_key
from statmart.operators.reshape import unpivot
from statmart.operators.sizing import broadcast_if_small
from statmart.sources.measures import MONTHS
from statmart.sources.schemas import raw_schema
from statmart.sources.seeds import inline_table

FUND_KEY = ("ramo", "anexo", "fondo")
GRAIN = ("anio", *FUND_KEY, "cve_ent")

# Codes and names of the budget branches that transfer funds to the states.
BRANCH_TYPES = {
    28: "Participaciones",
    33: "Aportaciones",
    23: "Provisiones salariales y económicas",
}


def with_state_code(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the normalised state name and look up `cve_ent` by exact alias match. Unmatched rows get a null code."""
    normalized = raw.withColumn("entidad_normalizada", normalize_name("entidad"))
    alias_lookup = aliases.select("nombre_normalizado", "cve_ent").filter(
        F.col("nombre_normalizado").isNotNull()
    )
    # With plain equality, Spark would infer an IsNotNull filter and normalise every name again to evaluate it.
    join_condition = F.col("entidad_normalizada").eqNullSafe(
        F.col("nombre_normalizado")
    )
    return normalized.join(
        broadcast_if_small(alias_lookup), join_condition, "left"
    ).drop("nombre_normalizado")


def resolve_states(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim string columns and resolve state codes, keeping the original name for auditing. No rows are dropped."""
    trimmed_cols = {name: trim(name) for name, dtype in raw.dtypes if dtype == "string"}
    resolved = with_state_code(raw, aliases).withColumns(trimmed_cols)
    leading_cols = [
        "id_fuente",
        "anio",
        *FUND_KEY,
        "entidad_original",
        "entidad_normalizada",
        "cve_ent",
    ]
    renamed = resolved.withColumnsRenamed(
        {"id": "id_fuente", "entidad": "entidad_original"}
    )
    return renamed.select(*leading_cols, columns_except(leading_cols))


def build_alias_table(spark: SparkSession, state_codes: Mapping[str, str]) -> DataFrame:
    """Build the alias table for `resolve_states` from a mapping of normalised names to state codes."""
    return inline_table(spark, state_codes.items(), raw_schema("alias_entidades"))


def resolve_compact_states(raw: DataFrame) -> DataFrame:
    """Apply `resolve_states` using only the five states of the compact variant."""
    return resolve_states(raw, build_alias_table(raw.sparkSession, COMPACT_STATE_CODES))


def is_state_line() -> Column:
    """Return a predicate matching lines whose total and consolidated flags are both false."""
    return ~F.col("es_total") & ~F.col("es_consolidado")


def valid_lines(lines: DataFrame, key: str = "asignacion_sk") -> DataFrame:
    """Filter to state lines with a resolved code and prepend a surrogate key. Lines with a null flag are dropped."""
    valid_df = lines.filter(is_state_line() & F.col("cve_ent").isNotNull())
    return valid_df.select(surrogate_key(*GRAIN).alias(key), "*")


def valid_budget_lines(lines: DataFrame) -> DataFrame:
    """Apply `valid_lines` with the compact variant's surrogate key name."""
    return valid_lines(lines, "presupuesto_sk")


def branch_type() -> Column:
    """Map the budget branch code to its name, or to null if the code is null."""
    fallback_label = F.concat(
        F.lit("Otro (ramo "), F.col("ramo").cast("string"), F.lit(")")
    )
    return label_codes("ramo", BRANCH_TYPES, fallback=fallback_label)


def funds(lines: DataFrame) -> DataFrame:
    """Build the fund dimension: one row per fund with a non-null branch, including the branch type."""
    distinct_funds = (
        lines.filter(F.col("ramo").isNotNull()).select(*FUND_KEY).distinct()
    )
    return distinct_funds.withColumn("tipo_ramo", branch_type())


def annual_fact(lines: DataFrame) -> DataFrame:
    """Build the wide fact table of annual and monthly amounts. The months do not necessarily sum to the annual amount."""
    return lines.select("asignacion_sk", "anio", "cve_ent", *FUND_KEY, "anual", *MONTHS)


def unpivot_months(lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot to one row per line and non-null month, with `id_cols`, `mes_nombre`, `mes_numero` and `monto`."""
    return unpivot(lines, id_cols, MONTHS, "mes_nombre", "monto", position="mes_numero")


def build_labelled_allocations(annual: DataFrame, states: DataFrame) -> DataFrame:
    """Add the state name and branch type to the wide fact table.

    The fund dimension is derived from these same lines, so a line has a match there exactly when
    branch, annex and fund are all non-null. Checking that directly avoids joining two growing tables.
    """
    has_fund_key = F.col("anexo").isNotNull() & F.col("fondo").isNotNull()
    return with_state_name(annual, states).withColumn(
        "tipo_ramo", F.when(has_fund_key, branch_type())
    )


def monthly_fact(annual: DataFrame, states: DataFrame) -> DataFrame:
    """Build the long-format fact table, with one row per labelled line and month."""
    return unpivot_months(
        build_labelled_allocations(annual, states),
        ["anio", "cve_ent", "nombre_entidad", *FUND_KEY, "tipo_ramo"],
    )


def monthly_budget(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Build the compact variant's long-format fact table, which omits the branch type."""
    return unpivot_months(
        with_state_name(lines, states), ["anio", "cve_ent", "nombre_entidad", *FUND_KEY]
    )


def select_dated_lines(lines: DataFrame) -> DataFrame:
    """Select the key, source row id, parsed publication date and amounts of each valid line."""
    published_on = parse_date("fecha_publicacion").alias("published_on")
    return lines.select(*GRAIN, "id_fuente", published_on, "anual", *MONTHS)


def get_latest_lines(dated_lines: DataFrame) -> DataFrame:
    """Return the latest line for each key by publication date, breaking ties by the most recent load.

    Null dates rank last, and a late-arriving older notice never overwrites a correction.
    """
    return first_per_key(dated_lines, GRAIN, ["-published_on", "-id_fuente"])
