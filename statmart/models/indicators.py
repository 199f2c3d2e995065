"""Indicator dimensions built from the data dictionaries published with each census edition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.text import extract_unit, short_description
from statmart.models.catalogs import clean_catalog
from statmart.operators.joins import flag_members
from statmart.operators.ranking import first_per_key

# Dictionary entries that describe an identifier column rather than a measure.
ECONOMIC_NON_MEASURES = tuple("""
    entidad municipio codigo id_estrato sector subsector rama subrama clase cvegeo
    entidad_federativa clave_municipio anio_censal
    """.split())
POPULATION_NON_MEASURES = (
    "entidad",
    "nom_ent",
    "mun",
    "nom_mun",
    "loc",
    "nom_loc",
    "ageb",
    "mza",
    "cvegeo",
)
COMPACT_NON_MEASURES = ("ENTIDAD", "MUNICIPIO", "CODIGO", "ID_ESTRATO", "E000")

# The economic census names its geographic variables E03, E04 and so on.
ECONOMIC_NON_MEASURE_PREFIX = "e"

# The fifteen headline indicators of the economic census.
KEY_INDICATORS = tuple(
    "ue h001a h000a h010a h020a a111a a121a a131a a211a a221a a700a a800a k000a i000a j000a".split()
)


def clean_economic_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return the economic measure entries from all editions, trimmed and with lowercase names."""
    entries = _filter_measure_entries(dictionary, ECONOMIC_NON_MEASURES)
    return entries.filter(
        ~F.col("nombre_columna").startswith(ECONOMIC_NON_MEASURE_PREFIX)
    )


def clean_population_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return the population measure entries from all editions, trimmed and with lowercase names."""
    return _filter_measure_entries(dictionary, POPULATION_NON_MEASURES)


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each indicator, breaking ties by ascending description and data type."""
    dated_entries = entries.select(
        "nombre_columna",
        "descripcion",
        "tipo_dato",
        F.col("anio").alias("anio_descripcion"),
    )
    return first_per_key(
        dated_entries,
        ["nombre_columna"],
        ["-anio_descripcion", "descripcion", "tipo_dato"],
    )


def economic_indicators(entries: DataFrame) -> DataFrame:
    """Return the latest entries with a short label, a unit and a headline indicator flag."""
    indicators = _with_label_and_unit(newest_entries(entries), stops="(:")
    return indicators.withColumn(
        "es_indicador_clave", F.col("nombre_columna").isin(*KEY_INDICATORS)
    )


def seeded_indicators(dictionary: DataFrame, key_list: DataFrame) -> DataFrame:
    """Build the compact variant's indicators from the raw dictionary, flagging headline ones from `key_list`.

    Names are not trimmed, and non-measures are excluded only on an exact, case-sensitive match.
    """
    name_col = F.col("nombre_columna")
    entries = dictionary.filter(~name_col.isin(*COMPACT_NON_MEASURES)).withColumn(
        "nombre_columna", F.lower(name_col)
    )
    indicators = _with_label_and_unit(newest_entries(entries), stops="(")
    return flag_members(
        indicators, key_list.filter("es_clave"), "nombre_columna", "es_indicador_clave"
    )


def _filter_measure_entries(
    dictionary: DataFrame, non_measures: Sequence[str]
) -> DataFrame:
    cleaned = clean_catalog(dictionary).withColumn(
        "nombre_columna", F.lower("nombre_columna")
    )
    return cleaned.filter(~F.col("nombre_columna").isin(*non_measures))


def _with_label_and_unit(entries: DataFrame, stops: str) -> DataFrame:
    return entries.select(
        "nombre_columna",
        "descripcion",
        short_description("descripcion", stops).alias("descripcion_corta"),
        extract_unit("descripcion").alias("unidad"),
        "tipo_dato",
        "anio_descripcion",
    )
