"""Reshape between wide format (one column per measure) and long format (one row per measure)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns, string_array_literal

MAX_SERIES = 1000


def explode_named_array(
    df: DataFrame,
    value_col: str,
    names: Sequence[str | None],
    name_col: str,
    position: str | None = None,
) -> DataFrame:
    """Explode the array column `value_col` into one row per non-null element.

    `name_col` holds the entry of `names` at the element's index. If `position` is given, a column
    of that name holds the 1-based index.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(value_col).alias("_place", "_element")
    )
    index = F.col("_place")
    element = F.col("_element")
    labels = {
        name_col: string_array_literal(names)[index],
        **({position: index + 1} if position else {}),
    }
    non_null_df = exploded_df.filter(element.isNotNull()).drop(value_col)
    return non_null_df.withColumns({**labels, value_col: element}).drop(
        "_place", "_element"
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
    position: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and non-null measure. Zeros are kept.

    The measures are packed into one array first. `DataFrame.unpivot` generates a projection per
    measure, which on wide census tables is too much code to compile and runs several times slower.
    """
    return explode_named_array(
        df.select(*id_cols, pack_columns(measures).alias(value_col)),
        value_col,
        measures,
        name_col,
        position,
    )


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    agg_func: str,
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Apply the SQL function `agg_func` to every measure per key, and return the non-null results in long format.

    This is equivalent to unpivoting and then grouping, but shuffles one row per key instead of one
    per key and measure.
    """
    wide_df = df.groupBy(*keys).agg(
        pack_columns(measures, f"{agg_func}({{}})").alias(value_col)
    )
    return explode_named_array(wide_df, value_col, measures, name_col)


def get_measure_columns(df: DataFrame, id_cols: Iterable[str]) -> list[str]:
    """Return all columns not in `id_cols`, in schema order."""
    excluded = set(id_cols)
    return [column for column in df.columns if column not in excluded]


def pivot_by_conditions(
    df: DataFrame, axis: Sequence[str], series: Mapping[str, Column], value_col: str
) -> DataFrame:
    """Pivot to one row per axis value and one column per series, summing the rows that meet its condition.

    Cells with no matching rows are null.
    """
    agg_exprs = [
        F.sum(F.when(condition, F.col(value_col))).alias(name)
        for name, condition in series.items()
    ]
    return df.groupBy(*axis).agg(*agg_exprs)


def pivot_series(
    df: DataFrame,
    axis: str,
    series: Sequence[str],
    value_col: str,
    null_label: str = "sin dato",
) -> DataFrame:
    """Pivot data with one value per axis value and series to one row per axis value and one column per series.

    The series are read from the data, with at most `MAX_SERIES` allowed. Each is named by joining its keys with
    ``" | "``, using `null_label` for nulls, and the columns are sorted by name.
    """
    keys = (F.coalesce(F.col(key).cast("string"), F.lit(null_label)) for key in series)
    labeled_df = df.withColumn("_series", F.concat_ws(" | ", *keys))
    series_names = sorted(
        row[0] for row in labeled_df.select("_series").distinct().take(MAX_SERIES + 1)
    )
    if len(series_names) > MAX_SERIES:
        raise ValueError(
            f"{list(series)} make more than {MAX_SERIES} series; narrow the selection"
        )
    return labeled_df.groupBy(axis).pivot("_series", series_names).agg(F.max(value_col))


def unpivot_series(wide_df: DataFrame) -> DataFrame:
    """Unpivot a `pivot_series` result to `axis_value`, `series_no`, `series` and `total`, keeping null cells."""
    _, *series_names = wide_df.columns
    aliases = [f"series_{index}" for index in range(len(series_names))]
    long_df = wide_df.toDF("axis", *aliases).select(
        "axis", F.posexplode(pack_columns(aliases).cast("array<double>"))
    )
    series = string_array_literal(series_names)[F.col("pos")]
    return long_df.select(
        F.col("axis").cast("string"), F.col("pos") + 1, series, "col"
    ).toDF("axis_value", "series_no", "series", "total")


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's mapping key as `label_col`."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
