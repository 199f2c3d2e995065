"""Shared Spark helpers for corpus operators: batch mapping, row keys and materialisation of intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statmart.llm.arrays import weighted_slices
from statmart.session import temporary_settings
from statmart.sources.raw import raw_path
from statmart.sources.scratch import materialize

# Working arrays are about 20x the size of the input text; this slice size keeps them CPU cache-friendly.
SLICE_BYTES = 2**19

# With Spark's default, a batch of long texts can use hundreds of megabytes as it is copied from the JVM to Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_FILES_PER_CORE = 3

_STEP_SPARK_CONF = {
    # A step's shuffle files are never read after its result is materialised, so executors can delete them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `source_dir`."""
    return spark.read.parquet(raw_path(source_dir, table))


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` to shared storage, where it survives executor loss, and read it back."""
    # Arrow's pools would otherwise retain memory from previously collected tables, competing with the driver JVM.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    with temporary_settings(df.sparkSession, _STEP_SPARK_CONF):
        return materialize(df)


def stored_narrow(df: DataFrame) -> DataFrame:
    """Materialise ids and counts in a few files per core, since the session's partitions are sized for full texts."""
    return stored(
        df.coalesce(_FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    )


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-`key` aggregates onto each row, without sending a large group to a single task.

    The aggregates are materialised first because adaptive query execution only splits a skewed key when both
    sides of the join come directly from a shuffle.
    """
    return df.join(stored_narrow(df.groupBy(key).agg(*aggregates)), key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores as needed to avoid a collision with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a key that identifies a document despite duplicate or null ids, and sorts by id with nulls last.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def is_holdout_text(num_folds: int) -> Column:
    """Flag one in `num_folds` texts as holdout by hash, so duplicate texts always land in the same split."""
    return F.pmod(F.xxhash64("text"), F.lit(num_folds)) == 0


def attach(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join `results`, which has a unique `row_key` column and a value column, adding the value as `output_col`."""
    join_key = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(join_key, row_key())
    return keyed_docs.join(results.toDF(join_key, output_col), join_key, "left").drop(
        join_key
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_size` bytes or list items in `column`, or one oversized row."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for row_slice in weighted_slices(lengths.fill_null(0).to_numpy(), max_size):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns (Arrow arrays, NumPy arrays or lists).

    As a side effect, this lowers the session's Arrow batch size limit unless it is already set.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    input_names = df.columns
    # Spark stores large closures, including captured tables, uncompressed on every node's disk, so compress first.
    compressed_func = zstandard.compress(cloudpickle.dumps(compute))

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, pa.Array):
            return column.cast(data_type)
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        return pa.array(column, data_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func = cloudpickle.loads(zstandard.decompress(compressed_func))
        for columns in func(batch.rename_columns(input_names) for batch in batches):
            arrays = [
                to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    # Use positional names because mapInArrow cannot handle column names containing dots.
    return df.toDF(
        *(f"column_{index}" for index in range(len(input_names)))
    ).mapInArrow(process_partition, schema)


def with_batch_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    by: str = "text",
    drop: Sequence = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches sliced by the size of column `by`.

    Existing columns with the same names are replaced, and columns in `drop` are removed.
    """
    added_schema = StructType.fromDDL(schema)
    excluded_names = {name.lower() for name in [*added_schema.names, *drop]}
    passthrough_indices = [
        index
        for index, name in enumerate(df.columns)
        if name.lower() not in excluded_names
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, by):
            yield [
                *(batch.column(index) for index in passthrough_indices),
                *compute(batch),
            ]

    return map_batches(
        df,
        append_columns,
        StructType(
            [df.schema[index] for index in passthrough_indices] + added_schema.fields
        ),
    )
