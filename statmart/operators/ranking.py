"""Sorting, row numbering, top-k and pagination.

A sort order is a list of column names; a leading ``-`` sorts a column descending. Nulls sort last in
both directions, and strings sort by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.sources.scratch import materialize


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in order_by
    ]


def add_row_numbers_bounded(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a 1-based `ordinal` to a small DataFrame, bounded by a limit or a fixed lookup table.

    The sort runs in a single partition; use `add_row_numbers` for anything that grows with the data.
    """
    row_number = F.row_number().over(Window.orderBy(*sort_keys(order_by)))
    return df.select(row_number.cast("long").alias("ordinal"), "*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based `ordinal` within each group. Scales to groups of any size.

    Rows are range-partitioned and numbered in parallel, then each partition is offset by the row
    counts of the preceding ones. Range boundaries are sampled, so the partitions are materialized to
    ensure that both steps, and any retry, see the same partitioning.
    """
    keys = sort_keys([*per, *order_by])
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(id_exprs)
    )
    partitioned_df = partitioned_df.withColumn("_run", F.struct(*per, "_range"))
    stats_df = partitioned_df.groupBy("_run").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
    cumulative_window = Window.partitionBy(
        *(F.col("_run")[key] for key in per)
    ).orderBy("_run._range")
    offsets_df = stats_df.select(
        "_run",
        (F.sum("_size").over(cumulative_window) - F.col("_last")).alias("_shift"),
    )
    ordinal = F.col("_place") + F.col("_shift")
    return partitioned_df.join(offsets_df, "_run").select(
        ordinal.alias("ordinal"), *df.columns
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows, overall or per group, with a 1-based `ordinal` as the first column.

    Each task applies the limit before the shuffle, so a skewed group costs no more than others.
    """
    if not per:
        return add_row_numbers_bounded(
            df.orderBy(*sort_keys(order_by)).limit(limit), order_by
        )
    row_number = F.row_number().over(
        Window.partitionBy(*per).orderBy(*sort_keys(order_by))
    )
    top_df = df.select(row_number.alias("ordinal"), "*").filter(
        F.col("ordinal") <= limit
    )
    return top_df.withColumn("ordinal", F.col("ordinal").cast("long"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`. Null keys are treated as equal."""
    return get_top_rows(df, order_by, 1, per=keys).drop("ordinal")


def rank_axis(
    df: DataFrame, axis: str, metric: str, total: str, rank: str
) -> DataFrame:
    """Add each axis value's `total` and its `rank` by that total to stacked chart data that is already limited."""
    totals_df = df.withColumn(total, F.sum(metric).over(Window.partitionBy(axis)))
    axis_rank = F.dense_rank().over(Window.orderBy(*sort_keys([f"-{total}", axis])))
    return totals_df.withColumn(rank, axis_rank.cast("long"))


def paginate(
    numbered_df: DataFrame, page_size: int, page: int | None = None
) -> DataFrame:
    """Add a 1-based `page_no` after `ordinal`, and filter to `page` if one is given."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError(
            f"page size and page number start at 1, got size {page_size} and page {page}"
        )
    page_no = F.ceil(F.col("ordinal") / page_size).alias("page_no")
    paged_df = numbered_df.select(
        "ordinal", page_no, *(name for name in numbered_df.columns if name != "ordinal")
    )
    return paged_df if page is None else paged_df.filter(F.col("page_no") == page)
