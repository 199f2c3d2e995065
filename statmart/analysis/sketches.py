"""Approximate aggregations using mergeable sketches, whose size does not grow with the input row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns
from statmart.models import population
from statmart.operators.reshape import get_measure_columns, explode_named_array
from statmart.operators.selection import filter_by_selection
from statmart.plans.lineage import TableRegistry

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# KLL with k = 800 has a rank error of about 0.35% at 99% confidence; 1% is over seven standard deviations.
_KLL_SIZE = 800
# HyperLogLog with 2^13 buckets has a standard error of about 1.2%.
_HLL_BUCKET_BITS = 13


def approx_block_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, p90 and p99 of every population indicator over each state's census blocks.

    Each estimate is an observed value within 1% of the target rank; `value_count` is exact. Sketches
    are built map-side, so block rows are never shuffled. A state's sketches are merged first by salt
    bucket and then per indicator, so that a large state is not skewed onto a single task.
    """
    blocks_df = filter_by_selection(
        TableRegistry(spark, source)["stg_cp__datos"], nivel_geografico="manzana"
    )
    measures = get_measure_columns(blocks_df, population.IDENTIFIERS)
    salted_sketches_df = (
        blocks_df.withColumn(
            "lane",
            F.spark_partition_id()
            % int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        .groupBy("anio", "cve_ent", "lane")
        .agg(
            pack_columns(measures, f"kll_sketch_agg_double({{}}, {_KLL_SIZE})").alias(
                "sketch"
            )
        )
    )
    group_keys = ["anio", "cve_ent", "indicador"]
    merged_df = (
        explode_named_array(salted_sketches_df, "sketch", measures, "indicador")
        .groupBy(*group_keys)
        .agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
        for name, p in QUANTILES.items()
    ]
    return merged_df.filter(F.col("value_count") > 0).select(
        *group_keys, "value_count", *estimates
    )


def approx_activity_reach(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the distinct municipality count for each activity, per census and across all censuses.

    The row with a null year is the union of the yearly sketches, so the fact table is scanned only once.
    """
    fact_df = TableRegistry(spark, source, warehouse)["fct_censo_economico"]
    municipal_df = filter_by_selection(fact_df, nivel_geografico="municipio").filter(
        F.col("anio").isNotNull()
    )
    yearly_sketches_df = municipal_df.groupBy("codigo_actividad", "anio").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("cve_ent", "cve_mun"), _HLL_BUCKET_BITS).alias(
            "places"
        ),
    )
    periods_df = yearly_sketches_df.withColumn(
        "anio", F.explode(F.array("anio", F.lit(None)))
    )
    return periods_df.groupBy("codigo_actividad", "anio").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("municipalities"),
    )
