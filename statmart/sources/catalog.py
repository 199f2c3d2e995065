"""Helpers for managing schemas and tables in the Spark catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from statmart.functions.columns import quote_text
from statmart.sources.files import Folder
from statmart.sources.raw import CATALOG_PREFIX, raw_path
from statmart.sources.schemas import raw_schema
from statmart.sources.scratch import shared_folder


def register_raw(spark: SparkSession, source: str, tables: Iterable[str]) -> str:
    """Register the source's tables in one catalog schema and return the schema name.

    The name is derived from a hash of the directory URI, so sources do not collide and registering
    again only picks up new files. The tables are external, so dropping them does not delete the files.
    """
    if source.startswith(CATALOG_PREFIX):
        return source.removeprefix(CATALOG_PREFIX)
    source_uri = Folder(spark, source).uri
    schema = "raw_" + hashlib.sha256(source_uri.encode()).hexdigest()[:12]
    create_schema(spark, schema, f"{shared_folder(spark)}/{schema}")
    for table in tables:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {schema}.{table} ({raw_schema(table)}) "
            f"USING parquet LOCATION {quote_text(raw_path(source_uri, table))}"
        )
        spark.catalog.refreshTable(f"{schema}.{table}")
    return schema


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_text(location)}")


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of the tables and views in a schema, excluding temporary views."""
    return sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        if not row.isTemporary
    )
