"""Cluster municipalities by age structure, employment, education and access to services."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns
from statmart.operators.selection import filter_by_selection
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize
from statmart.sources.seeds import inline_table
from statmart.sources.warehouse import Warehouse

CENTROIDS_TABLE = "model.municipality_centres"
SCALING_TABLE = "model.municipality_scaling"

FEATURES = {
    "children": "pob0_14 / pobtot",
    "seniors": "pob65_mas / pobtot",
    "employed": "pocupada / pobtot",
    "uninsured": "psinder / pobtot",
    "online": "vph_inter / tvivparhab",
    "drained": "vph_drenaj / tvivparhab",
    "schooling": "graproes",
}

_ID_COLUMNS = ("id_fuente", "cve_ent", "cve_mun")


def municipality_clusters(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    year: int = 2020,
    types: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Group municipalities into `types` clusters using k-means on seven standardised features.

    Rows with no population, no dwellings or a missing feature are dropped. Writes each feature's mean
    and standard deviation, and the centroids in standardised units, to the `model` schema.
    """
    totals = filter_by_selection(
        TableRegistry(spark, source)["int_cp__datos_municipio"], anio=year
    )
    inhabited = totals.filter((F.col("pobtot") > 0) & (F.col("tvivparhab") > 0))
    features = inhabited.selectExpr(
        *_ID_COLUMNS, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )
    features = materialize(features.dropna(subset=list(FEATURES)))

    scaling_stats = _compute_scaling_stats(features)
    assignments, centroids = _fit_kmeans(features, scaling_stats, types, seed)

    store = Warehouse(spark, warehouse)
    store.replace(
        SCALING_TABLE,
        inline_table(
            spark, scaling_stats, "feature string, mean double, deviation double"
        ),
    )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    store.replace(
        CENTROIDS_TABLE,
        inline_table(spark, centroids, f"cluster_id int, {feature_schema}"),
    )
    return assignments.select(*_ID_COLUMNS, "cluster_id")


def _compute_scaling_stats(features: DataFrame) -> list[tuple[str, float, float]]:
    """Return each feature's name, mean and standard deviation, or an empty list if there are no rows."""
    row_count, means, stddevs = features.agg(
        F.count("*"),
        pack_columns(FEATURES, "avg({})"),
        pack_columns(FEATURES, "if(min({0}) = max({0}), 0, stddev_pop({0}))"),
    ).first()
    return list(zip(FEATURES, means, stddevs)) if row_count else []


def _fit_kmeans(
    features: DataFrame, scaling_stats: list[tuple], k: int, seed: int
) -> tuple[DataFrame, list[tuple]]:
    """Fit k-means and return the rows with their `cluster_id`, plus each cluster's ID and centroid."""
    if not any(stddev for _, _, stddev in scaling_stats):
        # There is at most one distinct point, which k-means cannot handle.
        zero_centroid = (0, *[0.0] * len(FEATURES))
        return features.withColumn("cluster_id", F.lit(0)), (
            [zero_centroid] if scaling_stats else []
        )
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling_stats
    ]
    points = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(points)
    centroids = [
        (cluster_id, *centroid.tolist())
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    return model.transform(points), centroids
