"""Joins between fact, dimension and lookup tables.

Inputs that are too large to broadcast are shuffled, and adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column
from statmart.operators.sizing import broadcast_if_few_rows


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, ColumnLike],
    columns: Sequence[ColumnLike],
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension and add the dimension's `columns`.

    `on` maps each dimension join key to a fact column or expression. Null keys never match, and
    duplicate dimension keys duplicate the fact row. Unmatched rows are kept with null dimension
    columns unless `how` specifies another join type.
    """
    key_aliases = {key: f"_key_{key}" for key in on}
    lookup_df = dimension.select(
        *(F.col(key).alias(alias) for key, alias in key_aliases.items()), *columns
    )
    join_conditions = [
        as_column(on[key]) == F.col(alias) for key, alias in key_aliases.items()
    ]
    return fact.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def flag_members(
    df: DataFrame, members: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in `members`. Duplicate members add no rows."""
    joined = lookup_join(
        df, members.select(on).distinct(), {on: on}, [F.lit(True).alias(flag_col)]
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def find_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    non_null_children = child.filter(F.col(foreign_key).isNotNull())
    parent_keys = broadcast_if_few_rows(parent.select(parent_key))
    return lookup_join(
        non_null_children, parent_keys, {parent_key: foreign_key}, [], how="left_anti"
    )


def as_of_join(
    left: DataFrame, right: DataFrame, by: str, time: str, right_time: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before the left row's time.

    Both sides are unioned and windowed by key, which avoids a range join. Each key is sorted by a
    single task, so aggregate both sides to the output grain first. `right` must have at most one
    row per key and time. Null keys and null times never match.
    """
    payload = F.struct(*(column for column in right.columns if column != by))
    versions = right.dropna(subset=[by, right_time]).select(
        by, F.col(right_time).alias(time), payload.alias("_version")
    )
    is_left = F.col("_version").isNull()
    running_window = (
        Window.partitionBy(by)
        .orderBy(F.asc_nulls_first(time), is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = left.unionByName(versions, allowMissingColumns=True)
    matched = combined.withColumn(
        "_match", F.last("_version", ignorenulls=True).over(running_window)
    )
    return matched.filter(is_left).select(*left.columns, "_match.*")


def fuzzy_join(
    df: DataFrame,
    name_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    max_distance: int,
) -> DataFrame:
    """Join each name to the closest `lookup_df` row by Levenshtein `distance`, breaking ties in ascending order.

    The added columns are null if no candidate is within `max_distance`. Strings whose lengths differ
    by more than that cannot match, so length is the blocking key: each name joins to one row containing
    all candidates of a compatible length. `lookup_df` should be a small, manually maintained table;
    `df` can be any size.
    """
    payload_cols = [column for column in lookup_df.columns if column != lookup_col]
    length = F.length(lookup_col)
    candidates_by_length = (
        lookup_df.withColumn(
            "_length",
            F.explode(F.sequence(length - max_distance, length + max_distance)),
        )
        .groupBy("_length")
        .agg(F.collect_list(F.struct(lookup_col, *payload_cols)).alias("_candidates"))
    )
    scored_candidates = F.transform(
        "_candidates",
        lambda candidate: F.struct(
            F.levenshtein(F.col(name_col), candidate[lookup_col]).alias("distance"),
            candidate.alias("row"),
        ),
    )
    best_match = F.array_min(
        F.filter(scored_candidates, lambda match: match["distance"] <= max_distance)
    )
    matched = lookup_join(
        df, candidates_by_length, {"_length": F.length(name_col)}, ["_candidates"]
    ).withColumn("_best", best_match)
    return matched.select(*df.columns, "_best.row.*", "_best.distance")
