"""Test helpers for creating and inspecting DataFrames."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(spark: SparkSession, expression: Column, schema: str, rows) -> list:
    """Evaluate the expression on each row and return the values in input order."""
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def explain_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``df.explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def scanned_columns(df: DataFrame) -> set[str]:
    """Return the columns read by the plan's file scans."""
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", explain_plan(df))
        for name in re.findall(r"(\w+):", schema)
    }
