"""Deprivation index for city blocks: the first principal component of seven deprivation indicators."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns
from statmart.operators.ranking import add_row_numbers
from statmart.operators.selection import filter_by_selection
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize
from statmart.sources.seeds import inline_table
from statmart.sources.warehouse import Warehouse

WEIGHTS_TABLE = "model.deprivation_weights"
NUM_GRADES = 5

FEATURES = {
    "illiterate": "p15ym_an / p_15ymas",
    "unschooled": "p15ym_se / p_15ymas",
    "uninsured": "psinder / pobtot",
    "dirt_floor": "vph_pisoti / tvivparhab",
    "no_electricity": "vph_s_elec / tvivparhab",
    "no_water": "vph_aguafv / tvivparhab",
    "no_drain": "vph_nodren / tvivparhab",
}

_ID_COLUMNS = ("id_fuente", "cve_ent", "cve_mun")


def block_deprivation_index(
    spark: SparkSession, source: str, warehouse: str | None = None, year: int = 2020
) -> DataFrame:
    """Score inhabited blocks on education, health coverage and housing, and grade them by national quintile.

    Grades range from 1 (least deprived) to 5; tied scores get the same grade. Blocks with a null feature get a
    null score and grade. Each feature's mean, standard deviation and weight are stored in the `model` schema.
    """
    blocks_df = filter_by_selection(
        TableRegistry(spark, source)["stg_cp__datos"],
        anio=year,
        nivel_geografico="manzana",
    )
    inhabited_df = blocks_df.filter("pobtot > 0 AND p_15ymas > 0 AND tvivparhab > 0")
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    features_df = materialize(inhabited_df.selectExpr(*_ID_COLUMNS, *feature_exprs))

    model = _fit_first_principal_component(features_df.dropna(subset=list(FEATURES)))
    parameters_df = inline_table(
        spark, model, "feature string, mean double, deviation double, weight double"
    )
    Warehouse(spark, warehouse).replace(WEIGHTS_TABLE, parameters_df)

    terms = [
        (F.col(name) - mean) * (weight / stddev if stddev else 0)
        for name, mean, stddev, weight in model
    ]
    scored_df = features_df.select(
        *_ID_COLUMNS,
        (sum(terms) if terms else F.lit(None).cast("double")).alias("score"),
    )
    return scored_df.withColumn(
        "grade", _assign_quantile_grade(scored_df.select("score").dropna())
    )


def _fit_first_principal_component(
    complete_cases_df: DataFrame,
) -> list[tuple[str, float, float, float]]:
    """Return (name, mean, stddev, weight) per feature using one aggregation, or an empty list for empty input."""
    covariance_array = F.array(
        *(F.covar_pop(*pair) for pair in combinations_with_replacement(FEATURES, 2))
    )
    stats_df = complete_cases_df.agg(
        F.count("*"),
        pack_columns(FEATURES, "avg({})"),
        pack_columns(FEATURES, "min({0}) < max({0})"),
        covariance_array,
    )
    row_count, means, has_variance, upper_triangle = stats_df.first()
    if not row_count:
        return []
    covariances = np.zeros((len(FEATURES), len(FEATURES)))
    covariances[np.triu_indices(len(FEATURES))] = upper_triangle
    stddevs = np.where(has_variance, np.sqrt(covariances.diagonal()), 0)
    scales = np.where(stddevs > 0, stddevs, np.inf)
    weights = np.linalg.eigh(covariances / np.outer(scales, scales), UPLO="U")[1][:, -1]
    weights = weights if weights.sum() >= 0 else -weights
    return list(zip(FEATURES, means, stddevs.tolist(), weights.tolist()))


def _assign_quantile_grade(scores_df: DataFrame) -> Column:
    """Return the grade expression: 1 plus the number of exact quantile boundaries below the score."""
    row_count = scores_df.count()
    boundary_ranks = [
        -(-row_count * grade // NUM_GRADES) for grade in range(1, NUM_GRADES)
    ]
    quantiles = dict(
        add_row_numbers(scores_df, ["score"])
        .filter(F.col("ordinal").isin(boundary_ranks))
        .collect()
    )
    return 1 + sum(
        (F.col("score") > quantiles.get(rank)).cast("int") for rank in boundary_ranks
    )
