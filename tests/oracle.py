"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statmart.sources.schemas import RAW_COLUMNS


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw source table."""
    connection = duckdb.connect()
    for table in RAW_COLUMNS:
        path = Path(source, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that `df` matches the query's column names, order, types and rows, ignoring row order."""
    with connect(source) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(
                f"{name} differs, first in {next(pair for pair in pairs if pair[0] != pair[1])}"
            )
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )
