"""Size-based broadcast hints. They affect only the join strategy, never the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_BYTES = 10 * 2**20
MAX_BROADCAST_ROWS = 10_000


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate, based on input file sizes, is at most `SMALL_BYTES`."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES


def has_few_rows(df: DataFrame) -> bool:
    """Return whether the DataFrame has at most `MAX_BROADCAST_ROWS` rows. Triggers a count."""
    return df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small enough; a larger one falls back to a shuffle join.

    A lookup table has few distinct keys, so shuffling on them would be heavily skewed.
    """
    return F.broadcast(df) if is_small(df) else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but for a narrow aggregate, which Spark estimates to be as large as its source table.

    Falls back to counting rows when the size estimate exceeds the threshold.
    """
    return F.broadcast(df) if is_small(df) or has_few_rows(df) else df
