"""Industry structure analysis: sector breakdown by firm size, and co-location of activities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.columns import columns_except
from statmart.operators.joins import lookup_join
from statmart.operators.selection import filter_by_selection
from statmart.operators.sizing import broadcast_if_few_rows, broadcast_if_small
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize


def size_band_structure(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate establishments, employment and value added per worker by state, sector and firm size.

    Values are summed from municipal rows. `establishment_share` is a size band's share of the total over all
    bands, and `coverage` is the fraction of the published all-sizes total that the bands account for.
    """
    tables = TableRegistry(spark, source, warehouse)
    sector_keys = ["anio", "cve_ent", "codigo_sector"]
    municipal_df = filter_by_selection(
        tables["fct_censo_economico"],
        nivel_geografico="municipio",
        nivel_scian="sector",
    )

    def sum_where_not_null(measure: str, required_column: str) -> Column:
        return F.sum(F.when(F.col(required_column).isNotNull(), F.col(measure)))

    bands_df = municipal_df.groupBy(*sector_keys, "id_estrato").agg(
        F.sum("ue").alias("establishments"),
        F.sum("h001a").alias("employed"),
        F.count_if(F.isnull("h001a")).alias("withheld_rows"),
        F.try_divide(
            sum_where_not_null("a111a", "h001a"), sum_where_not_null("h001a", "a111a")
        ).alias("value_added_per_worker"),
    )
    is_band = F.col("id_estrato").isNotNull()
    bands_total, all_sizes_total = (
        F.sum(F.when(condition, F.col("establishments"))).over(
            Window.partitionBy(*sector_keys)
        )
        for condition in (is_band, ~is_band)
    )
    share_columns = {
        "establishment_share": F.try_divide("establishments", bands_total),
        "coverage": F.try_divide(bands_total, all_sizes_total),
    }
    labels_df = broadcast_if_small(tables["dim_estratos"])
    labelled_df = lookup_join(
        bands_df.withColumns(share_columns).where(is_band),
        labels_df,
        {"id_estrato": "id_estrato"},
        ["descripcion"],
    )
    leading_columns = [*sector_keys, "id_estrato", "descripcion"]
    return labelled_df.select(*leading_columns, columns_except(leading_columns))


def activity_colocation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build a weighted network of activity classes that co-occur in municipalities, for each census.

    A class is present where it has establishments of any size. `proximity` is the fraction of the more common
    class's municipalities that have both, and `lift` is the ratio of observed co-occurrences to those expected
    by chance.
    """
    fact_df = TableRegistry(spark, source, warehouse)["fct_censo_economico"]
    presence_df = filter_by_selection(
        fact_df, nivel_geografico="municipio", nivel_scian="clase"
    ).where("anio IS NOT NULL AND ue > 0")
    # The size of each collected set is bounded by the number of classes in the catalogue.
    municipalities_df = presence_df.groupBy("anio", "cve_ent", "cve_mun").agg(
        F.collect_set("codigo_actividad").alias("classes")
    )
    municipalities_df = materialize(municipalities_df.select("anio", "classes"))

    yearly_counts_df = municipalities_df.groupBy("anio").agg(
        F.count("*").alias("places")
    )
    class_counts_df = (
        municipalities_df.select("anio", F.explode("classes"))
        .groupBy("anio", "col")
        .count()
    )
    pairs_df = _count_cooccurrences(municipalities_df).join(
        broadcast_if_few_rows(yearly_counts_df), "anio"
    )
    for side in "ab":
        side_counts_df = class_counts_df.toDF(
            "anio", f"codigo_{side}", f"municipalities_{side}"
        )
        pairs_df = pairs_df.join(
            broadcast_if_few_rows(side_counts_df), ["anio", f"codigo_{side}"]
        )
    return pairs_df.selectExpr(
        *(
            "anio",
            "codigo_a",
            "codigo_b",
            "municipalities_a",
            "municipalities_b",
            "shared",
        ),
        "shared / greatest(municipalities_a, municipalities_b) AS proximity",
        "shared / municipalities_a * places / municipalities_b AS lift",
    )


def _count_cooccurrences(municipalities_df: DataFrame) -> DataFrame:
    """Count the municipalities containing each class pair, processing thousands at once per matrix product."""

    def count_batch_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for year, classes in (
            group for batch in batches for group in batch.groupby("anio")["classes"]
        ):
            exploded_classes = classes.reset_index(drop=True).explode()
            column_indices, codes = exploded_classes.factorize(sort=True)
            presence_matrix = np.zeros((len(classes), len(codes)), np.float32)
            presence_matrix[exploded_classes.index, column_indices] = 1
            pair_counts = np.triu(presence_matrix.T @ presence_matrix, 1).astype(
                np.int64
            )
            a, b = pair_counts.nonzero()
            yield pd.DataFrame(
                {
                    "anio": year,
                    "codigo_a": codes[a],
                    "codigo_b": codes[b],
                    "shared": pair_counts[a, b],
                }
            )

    partial_counts_df = municipalities_df.mapInPandas(
        count_batch_pairs, "anio int, codigo_a string, codigo_b string, shared long"
    )
    return partial_counts_df.groupBy("anio", "codigo_a", "codigo_b").agg(
        F.sum("shared").alias("shared")
    )
