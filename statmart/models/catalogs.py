"""Geography, size band and industry dimensions built from the publisher's catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.geography import municipality_key
from statmart.functions.industry import COMPACT_SCIAN, SCIAN, Classification
from statmart.functions.text import trim
from statmart.operators.joins import lookup_join
from statmart.operators.sizing import broadcast_if_few_rows


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Trim every string column. Nulls are preserved and blank values become empty strings."""
    return catalog.withColumns(
        {name: trim(name) for name, dtype in catalog.dtypes if dtype == "string"}
    )


def states(places: DataFrame) -> DataFrame:
    """Return distinct state codes and names. Conflicting spellings yield duplicate codes, which a quality check reports."""
    return places.select("cve_ent", "nombre_entidad").distinct()


def municipalities(places: DataFrame) -> DataFrame:
    """Build the municipality dimension, keyed by `cvegeo`."""
    return places.select(
        "cvegeo", "cve_ent", "cve_mun", "nombre_entidad", "nombre_municipio"
    )


def size_bands(bands: DataFrame) -> DataFrame:
    """Build the firm-size band dimension. The code of the all-sizes band is an empty string."""
    return bands.select("id_estrato", "descripcion")


def industry_tree(
    activities: DataFrame, classification: Classification = SCIAN
) -> DataFrame:
    """Build the industry dimension: one row per activity with its level, parent, sector and sector label.

    The label is propagated with a window function rather than a self-join, which keeps the dimension's
    size estimate equal to the catalogue's so that Spark can broadcast it.
    """
    hierarchy = activities.select(
        "codigo", "descripcion", F.lower("clasificador").alias("nivel")
    ).select(
        "*",
        classification.parent_code("codigo", "nivel").alias("codigo_padre"),
        classification.sector_code("codigo").alias("codigo_sector"),
    )
    is_sector_root = (F.col("nivel") == "sector") & (
        F.col("codigo") == F.col("codigo_sector")
    )
    sector_label = F.max(F.when(is_sector_root, F.col("descripcion"))).over(
        Window.partitionBy("codigo_sector")
    )
    return hierarchy.withColumn("descripcion_sector", sector_label)


def compact_industry_tree(activities: DataFrame) -> DataFrame:
    """Build the compact variant's industry dimension, which has three levels and one composite sector."""
    return industry_tree(activities, COMPACT_SCIAN)


def with_state_name(df: DataFrame, state_dimension: DataFrame) -> DataFrame:
    """Add `nombre_entidad` by joining on `cve_ent`."""
    return lookup_join(
        df,
        broadcast_if_few_rows(state_dimension),
        {"cve_ent": "cve_ent"},
        ["nombre_entidad"],
    )


def with_municipality_name(
    df: DataFrame, municipality_dimension: DataFrame
) -> DataFrame:
    """Look up `nombre_municipio` by `cve_ent` and `cve_mun`. This dimension grows, so Spark chooses the join strategy."""
    return lookup_join(
        df, municipality_dimension, {"cvegeo": municipality_key()}, ["nombre_municipio"]
    )
