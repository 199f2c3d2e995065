"""Impute employment that the economic census suppresses for confidentiality in cells with few establishments.

The model predicts log employees per establishment using hierarchical shrinkage. Cells are segmented
by size band, sector, subsector, activity and state, in that order. Each segment's mean is shrunk
towards its parent segment's estimate, with stronger shrinkage for segments with fewer rows. An
unseen segment falls back to its parent's estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.industry import SCIAN
from statmart.functions.text import as_label
from statmart.operators.joins import lookup_join
from statmart.operators.sizing import broadcast_if_small
from statmart.plans.lineage import TableRegistry
from statmart.sources.scratch import materialize
from statmart.sources.warehouse import Warehouse

MODEL_TABLE = "model.staff_per_establishment"
ESTIMATES_TABLE = "mart.employment_estimates"
ACCURACY_TABLE = "audit.employment_accuracy"

# Weight of the prior (the parent segment's estimate), as an equivalent number of rows.
_PRIOR_ROWS = 4.0
# Upper bound on log values, so that exponentiating them cannot overflow a double.
_MAX_LOG = 700.0


def estimate_withheld_employment(
    spark: SparkSession, source: str, warehouse: str | None = None, year: int = 2024
) -> DataFrame:
    """Fit employees per establishment on earlier censuses and estimate `h001a` for every cell in `year`.

    The establishment count is the only measure from `year` used for prediction. Writes the model, the
    estimates and their mean absolute log error on the published cells, along with the error of a
    baseline that always predicts the median of the earlier censuses.
    """
    store = Warehouse(spark, warehouse)
    census = TableRegistry(spark, source)["stg_ce__datos"]
    cells = census.select(
        "id_fuente", "anio", "cve_ent", "codigo_actividad", "id_estrato", "ue", "h001a"
    )
    cells = cells.filter(F.col("ue") > 0)
    has_label = F.col("h001a") >= 0
    training_df = cells.filter(has_label & (F.col("anio") < year))

    model = store.replace(MODEL_TABLE, fit_staffing(training_df))
    predictions = predict_staff(cells.filter(F.col("anio") == year), model)
    estimates = store.replace(
        ESTIMATES_TABLE, predictions.select("id_fuente", "h001a", "estimate")
    )

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("h001a")))

    median = training_df.agg(F.percentile_approx("h001a", 0.5)).scalar()
    holdout_df = estimates.filter(has_label).withColumn("median", median)
    accuracy = holdout_df.agg(
        F.count("*").alias("row_count"),
        mean_absolute_log_error("estimate").alias("error"),
        mean_absolute_log_error("median").alias("baseline_error"),
    )
    store.replace(ACCURACY_TABLE, accuracy)
    return estimates


def fit_staffing(training_df: DataFrame) -> DataFrame:
    """Compute `row_count` and `mean_log_size` for every `segment` at every `depth` in a single aggregation."""
    log_size = (F.log1p("h001a") - F.log("ue")).alias("log_size")
    return (
        training_df.select(
            F.posexplode(F.array(*_build_segment_keys())).alias("depth", "segment"),
            log_size,
        )
        .groupBy("depth", "segment")
        .agg(F.count("*").alias("row_count"), F.avg("log_size").alias("mean_log_size"))
    )


def predict_staff(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Add a finite, non-negative employment `estimate` for each cell that has establishments."""
    _, *segment_keys = _build_segment_keys()
    # The deepest level holds most of the model. The upper levels have a few hot keys and are small enough to broadcast.
    upper_levels = materialize(model.filter(F.col("depth") < len(segment_keys)))
    log_size = F.coalesce(
        upper_levels.filter("depth = 0").agg(F.max("mean_log_size")).scalar(),
        F.lit(0.0),
    )
    joined = cells
    for depth, segment_key in enumerate(segment_keys, 1):
        stats_col = f"_seen_{depth}"
        stats = F.struct("row_count", "mean_log_size").alias(stats_col)
        lookup_df = (
            broadcast_if_small(upper_levels) if depth < len(segment_keys) else model
        )
        joined = lookup_join(joined, lookup_df, {"segment": segment_key}, [stats])
        count = F.col(stats_col)["row_count"]
        mean = F.col(stats_col)["mean_log_size"]
        log_size = (F.zeroifnull(count * mean) + _PRIOR_ROWS * log_size) / (
            F.zeroifnull(count) + _PRIOR_ROWS
        )
    log_staff = F.least(F.greatest(log_size + F.log("ue"), F.lit(0.0)), F.lit(_MAX_LOG))
    return joined.select(*cells.columns, F.expm1(log_staff).alias("estimate"))


def _build_segment_keys() -> list[Column]:
    """Build a cell's segment keys, such as ``all/2/46``, ordered from the whole census to the finest level."""
    activity = "codigo_actividad"
    levels = [
        "id_estrato",
        SCIAN.sector_code(activity),
        SCIAN.code_at(activity, "subsector"),
        activity,
        "cve_ent",
    ]
    path = [F.lit("all"), *map(as_label, levels)]
    return [F.concat_ws("/", *path[: depth + 1]) for depth in range(len(path))]
