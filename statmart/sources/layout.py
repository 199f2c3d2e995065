"""Physical table layouts that enable partition pruning and data skipping in place of indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A table layout partitioned by `partition_by`, with files sorted by `sort_by` for Parquet min/max statistics.

    Partition only by clean, low-cardinality columns: partition paths cannot distinguish an empty
    string from null. With `ordered`, files are range-partitioned on the sort key, at the cost of a
    sampling pass; without it, rows are only clustered by key. `arranged` indicates that `arrange`
    has already been applied to the rows.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    ordered: bool = False
    arranged: bool = False

    def distribute(self, df: DataFrame) -> DataFrame:
        """Range-partition or rebalance rows for writing. Both spread a skewed key across several tasks."""
        keys = (*self.partition_by, *self.sort_by)
        if self.ordered:
            # Use the input partition id as a tiebreaker. Unlike a random salt, it is stable across retries.
            return df.repartitionByRange(*keys, F.spark_partition_id())
        return df.hint("rebalance", *keys)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows for writing."""
        if self.arranged or not self.sort_by:
            return df
        return self.distribute(df).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame as Parquet to a directory that must not exist yet."""
        self.arrange(df).write.partitionBy(*self.partition_by).parquet(path)


UNPARTITIONED = Layout()
