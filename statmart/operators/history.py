"""Type 2 slowly changing dimensions (SCD2), with one row per version of an attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_scd2(
    history: DataFrame | None, updates: DataFrame, keys: Sequence[str], attribute: str
) -> DataFrame:
    """Merge updates into an SCD2 history, closing changed versions and inserting new ones.

    `updates` must have one row per key, with `attribute` and `valid_from`, and must not predate anything
    in `history`. Keys missing from it keep their current version. A row with the same key and `valid_from`
    as an existing version replaces it, so replaying the latest batch is idempotent. Values are compared
    with exact, null-safe equality.
    """
    records = updates.select(
        *keys, attribute, "valid_from", F.lit(True).alias("_incoming")
    )
    if history is not None:
        records = records.union(
            history.select(*keys, attribute, "valid_from", F.lit(False))
        )

    version_window = Window.partitionBy(*keys).orderBy("valid_from", "_incoming")
    next_valid_from = F.lead("valid_from").over(version_window)
    row_number = F.row_number().over(version_window)
    deduplicated = records.withColumn(
        "_stands", ~next_valid_from.eqNullSafe(F.col("valid_from"))
    ).filter("_stands")
    is_new_version = (row_number == 1) | ~F.lag(attribute).over(
        version_window
    ).eqNullSafe(F.col(attribute))
    versions = deduplicated.withColumn("_changes", is_new_version).filter("_changes")
    return versions.select(
        *keys,
        row_number.alias("version_no"),
        attribute,
        "valid_from",
        next_valid_from.alias("valid_to"),
        next_valid_from.isNull().alias("is_current"),
    )
