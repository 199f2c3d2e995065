"""Small, manually maintained seed tables, loaded from CSV files or constants."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file with a header row using an explicit schema. A header mismatch or malformed value is an error.

    An unquoted empty field is null, and a quoted one (``""``) is an empty string.
    """
    strict_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, schema, multiLine=True, escape='"', nullValue=r"\N", **strict_options
    )


def write_seed(df: DataFrame, path: str) -> None:
    """Write a seed to a new directory as CSV with a header. It round-trips through `read_seed`, whitespace included."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows embedded in the query plan.

    Unlike `createDataFrame` on a list, it needs no Python workers, and the optimizer knows it is small.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )
