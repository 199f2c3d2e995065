"""Batch and streaming readers for the raw tables.

A source is either a directory on a Hadoop-compatible file system, with one Parquet file or directory
``<table>.parquet`` per table, or ``catalog:<schema>`` for tables registered in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statmart.sources.files import Folder
from statmart.sources.schemas import RAW_COLUMNS, raw_schema

CATALOG_PREFIX = "catalog:"


def raw_path(source: str, table: str) -> str:
    """Return the path of a table in a directory source."""
    if source.startswith(CATALOG_PREFIX):
        raise ValueError(
            f"this job reads files and needs a folder as its source, not {source!r}"
        )
    return f"{source.rstrip('/')}/{table}.parquet"


def has_raw(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether the table exists in the source."""
    if source.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(
            f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        )
    return Folder(spark, source).exists(f"{table}.parquet")


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema. Columns missing from the source data are filled with nulls."""
    if not source.startswith(CATALOG_PREFIX):
        return spark.read.schema(raw_schema(table)).parquet(raw_path(source, table))
    df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    source_columns = {column.lower() for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({column if column in source_columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in RAW_COLUMNS[table].items()
        )
    )


def stream_raw(
    spark: SparkSession,
    source: str,
    table: str,
    landing_dir: str | None,
    files_per_batch: int,
) -> DataFrame:
    """Stream a raw table's files with its declared schema, from `landing_dir` if given, otherwise from the source."""
    reader = spark.readStream.schema(raw_schema(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(landing_dir or raw_path(source, "{" + table + "}"))
