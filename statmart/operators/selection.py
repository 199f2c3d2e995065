"""Filtering by selected values, by search text and by matching rows in another DataFrame."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.text import contains_ignoring_case
from statmart.operators.reshape import explode_named_array

Selection = Mapping[str, Any]
"""Maps a column name to one value or a list of values. An empty list applies no filter."""


def selected_values(value: Any) -> list:
    """Normalize a selection entry, either a scalar or an iterable, to a list."""
    return (
        list(value)
        if isinstance(value, Iterable) and not isinstance(value, str)
        else [value]
    )


def selection_condition(selection: Selection) -> Column:
    """Build a predicate for rows that match every filter in the selection. Nulls never match a list of values."""
    values_by_column = {
        column: selected_values(value) for column, value in selection.items()
    }
    conditions = [
        F.col(column).isin(values)
        for column, values in values_by_column.items()
        if values
    ]
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def filter_by_selection(df: DataFrame, /, **selection: Any) -> DataFrame:
    """Filter to rows that match the given value, or one of the given values, in each named column."""
    return df.filter(selection_condition(selection)) if selection else df


def search_rows(
    df: DataFrame, columns: Sequence[str], search_text: str | None
) -> DataFrame:
    """Filter to rows where any of `columns` contains `search_text`, ignoring case. Without text, return all rows."""
    if not search_text:
        return df
    return df.filter(
        reduce(
            operator.or_,
            (contains_ignoring_case(column, search_text) for column in columns),
        )
    )


def cross_filter(
    df: DataFrame, selected_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter to rows whose `join_keys` occur in `selected_df`, using a semi join so that rows are not duplicated."""
    return df.join(selected_df.select(*join_keys), list(join_keys), "left_semi")


def get_facet_values(
    df: DataFrame, facets: Mapping[str, tuple[str, Selection]]
) -> DataFrame:
    """Return the distinct values of several columns, each filtered by its own selection, in one scan.

    `facets` maps a name to a column and a selection. The result has that name in `facet` and the
    value as a string in `value`. Null values are included.
    """
    filters = [
        (column, selection_condition(selection))
        for column, selection in facets.values()
    ]
    exprs = [
        F.when(condition, F.struct(F.col(column).cast("string").alias("value")))
        for column, condition in filters
    ]
    filtered_df = df.filter(
        reduce(operator.or_, (condition for _, condition in filters))
    )
    values_df = explode_named_array(
        filtered_df.select(F.array(*exprs).alias("offer")),
        "offer",
        list(facets),
        "facet",
    )
    return values_df.select("facet", "offer.value").distinct()
