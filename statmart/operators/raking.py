"""Iterative proportional fitting of many two-way tables at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.operators.sizing import has_few_rows
from statmart.sources.scratch import materialize

SWEEPS_PER_CHECKPOINT = 5


def rake(
    cells_df: DataFrame, block_key: str, row_key: str, column_key: str, iterations: int
) -> DataFrame:
    """Alternately scale the cells of each block's table to its column targets and its row targets.

    `cells_df` has one row per non-null `block_key`, `row_key` and `column_key`, with a positive `seed`,
    `row_target` and `column_target`. A table may have any number of rows but few columns. Returns the three
    keys and the `estimate` after the given number of `iterations`. Rows are scaled last, so their targets are met.

    No task has to hold an entire block. Each estimate is the seed times a row factor times a column factor. Each
    table row is stored as one array, so its factor is computed locally. Only the column factors are carried
    between iterations, so as long as they can be broadcast the cells are not shuffled again.
    """
    if iterations < 1:
        raise ValueError(f"raking takes at least one sweep, got {iterations}")
    entries = F.collect_list(F.struct(column_key, "seed", "column_target")).alias(
        "entries"
    )
    rows_df = materialize(
        cells_df.groupBy(block_key, row_key, "row_target").agg(entries)
    )
    column_factor = (
        F.max("column_target") / F.sum(F.col("seed") * F.col("row_factor"))
    ).alias("factor")
    factor_map = F.map_from_entries(
        F.collect_list(F.struct(column_key, "factor"))
    ).alias("factors")

    def add_scaled_entry(acc: Column, entry: Column) -> Column:
        return acc + entry["seed"] * F.col("factors")[entry[column_key]]

    row_factor = F.col("row_target") / F.aggregate(
        "entries", F.lit(0.0), add_scaled_entry
    )

    scaled_df = rows_df.withColumn("row_factor", F.lit(1.0)).select(
        "*", F.inline("entries")
    )
    can_broadcast = has_few_rows(scaled_df.select(block_key, column_key).distinct())
    for iteration in range(1, iterations + 1):
        factors_df = (
            scaled_df.groupBy(block_key, column_key)
            .agg(column_factor)
            .groupBy(block_key)
            .agg(factor_map)
        )
        if iteration % SWEEPS_PER_CHECKPOINT == 0:
            factors_df = materialize(factors_df)
        joined_df = rows_df.join(
            F.broadcast(factors_df) if can_broadcast else factors_df, block_key
        )
        scaled_df = joined_df.withColumn("row_factor", row_factor).select(
            "*", F.inline("entries")
        )
    estimate = F.col("seed") * F.col("factors")[F.col(column_key)] * F.col("row_factor")
    return scaled_df.select(block_key, row_key, column_key, estimate.alias("estimate"))
