"""Data profiling for raw tables: value frequencies and measure completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns, quote_name, string_array_literal
from statmart.functions.text import trim
from statmart.operators.reshape import explode_named_array

# Number of hash buckets, bounded so that the list of bucket IDs can always be broadcast.
_SLICES = 2**20


def count_rows(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count` of the table or of each group. Null keys form their own group."""
    return df.groupBy(*group_by).agg(F.count("*").alias("row_count"))


def find_untrimmed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each `raw_value` that trimming would change, with its `column_name`, length and frequency."""
    untrimmed = F.array(
        *(F.when(F.col(column) != trim(column), F.col(column)) for column in columns)
    )
    values_df = explode_named_array(
        df.select(untrimmed.alias("raw_value")), "raw_value", columns, "column_name"
    )
    return count_rows(values_df, ["column_name", "raw_value"]).select(
        "column_name",
        "raw_value",
        F.length("raw_value").alias("char_count"),
        "row_count",
    )


def profile_measures(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str], name_col: str
) -> DataFrame:
    """Compute non-null, null and zero counts plus min and max per group and measure, in one scan."""
    packed_df = df.select(*group_by, pack_columns(measures).alias("_values"))
    long_df = packed_df.select(
        *group_by, F.posexplode_outer("_values").alias("_place", "_value")
    )
    value = F.col("_value")
    statistics = {
        "filled_count": F.count(value),
        "null_count": F.count_if(value.isNull()),
        "zero_count": F.count_if(value == 0),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }
    profile_df = long_df.groupBy(*group_by, "_place").agg(
        *(expr.alias(name) for name, expr in statistics.items())
    )
    return profile_df.select(
        *group_by,
        string_array_literal(measures)[F.col("_place")].alias(name_col),
        *statistics,
    )


def count_changes(
    before_df: DataFrame, after_df: DataFrame, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `added` and `removed` between two versions of a flat table, compared as multisets of rows.

    Each row is identified by a 128-bit digest of all its columns. Both versions are hash-bucketed on `bucket_by`,
    which affects performance but never the result. If a bucket exists in only one version, or has the same
    checksums in both, its row count is enough. Only the digests of the remaining buckets are shuffled.
    """

    def build_hash_expr(seed: int, columns: Sequence[str]) -> str:
        # xxhash64 skips nulls, so include a null flag for each column.
        parts = (f"isnull({name}), {name}" for name in map(quote_name, columns))
        return f"xxhash64({', '.join([str(seed), *parts])})"

    signed_df = before_df.withColumn("_sign", F.lit(-1)).unionByName(
        after_df.withColumn("_sign", F.lit(1))
    )
    digest = {
        "high": build_hash_expr(1, before_df.columns),
        "low": build_hash_expr(2, before_df.columns[::-1]),
    }
    digest_exprs = (f"{expr} AS {name}" for name, expr in digest.items())
    hashed_df = signed_df.selectExpr(
        "_sign",
        f"{build_hash_expr(0, bucket_by)} & {_SLICES - 1} AS slice",
        *digest_exprs,
    )

    # Sum the digests in 32-bit chunks to avoid overflow.
    terms = [
        "1",
        *(
            f"shiftright(shiftleft({half}, {bits}), 32)"
            for half in digest
            for bits in (0, 32)
        ),
    ]
    mismatch = " OR ".join(f"sum(_sign * {term}) != 0" for term in terms)
    delta = F.sum("_sign").alias("balance")
    buckets_df = hashed_df.groupBy("slice").agg(
        delta, F.expr(f"min(_sign) < max(_sign) AND ({mismatch}) AS mixed")
    )
    candidates_df = hashed_df.join(
        F.broadcast(buckets_df.filter("mixed").select("slice")), "slice", "left_semi"
    )
    row_deltas_df = candidates_df.groupBy(*digest).agg(delta)
    deltas_df = (
        buckets_df.filter("NOT mixed")
        .select("balance")
        .union(row_deltas_df.select("balance"))
    )
    return deltas_df.selectExpr(
        "coalesce(sum(greatest(balance, 0)), 0) AS added",
        "coalesce(sum(greatest(-balance, 0)), 0) AS removed",
    )
