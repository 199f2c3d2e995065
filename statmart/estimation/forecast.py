"""Forecast next year's monthly allocations.

A fund's seasonality and distribution across states are stable from year to year, and mainly its
total changes. The model therefore fits one growth factor per fund: its average annual growth, shrunk
towards the growth across all funds, with stronger shrinkage for shorter histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns
from statmart.models.allocations import (
    FUND_KEY,
    unpivot_months,
    get_latest_lines,
    select_dated_lines,
)
from statmart.plans.lineage import TableRegistry
from statmart.sources.measures import MONTHS
from statmart.sources.scratch import materialize
from statmart.sources.warehouse import Warehouse

MODEL_TABLE = "model.fund_growth"
FORECASTS_TABLE = "mart.allocation_forecasts"
ACCURACY = "audit.forecast_accuracy"

# Weight of the prior (growth across all funds), as an equivalent number of years of history.
_PRIOR_YEARS = 2.0
# Each month's year-over-year log change is clipped to this magnitude.
_MAX_LOG_CHANGE = 0.4


def forecast_monthly_allocations(
    spark: SparkSession, source: str, warehouse: str | None = None, year: int = 2025
) -> DataFrame:
    """Forecast monthly amounts by state and fund for `year`, using only earlier years.

    Returns one row per amount in effect for the previous year, with that amount, the forecast and
    the actual amount if published. Writes the model, the forecasts and their total absolute error,
    along with the error of a seasonal naive baseline that repeats the previous year.
    """
    store = Warehouse(spark, warehouse)
    lines = select_dated_lines(
        TableRegistry(spark, source)["int_dof__asignaciones"]
    ).filter(F.col("anio") <= year)
    yoy_pairs = _build_year_over_year_pairs(get_latest_lines(lines))

    model = store.replace(MODEL_TABLE, fit_growth(yoy_pairs, year - 1))
    growth = model.select(F.struct(*FUND_KEY).alias("fund"), "growth")
    base = yoy_pairs.filter(F.col("anio") == year - 1).withColumn(
        "fund", F.struct(*FUND_KEY)
    )
    forecast = (F.col("previous") * F.col("growth")).alias("forecast")
    predictions = base.join(growth, "fund").select(
        *FUND_KEY, "cve_ent", "mes_numero", "previous", "actual", forecast
    )
    forecasts = store.replace(FORECASTS_TABLE, predictions)

    def total_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual")))

    accuracy = forecasts.agg(
        F.count("actual").alias("row_count"),
        total_absolute_error("forecast").alias("error"),
        total_absolute_error("previous").alias("baseline_error"),
    )
    store.replace(ACCURACY, accuracy)
    return forecasts


def fit_growth(yoy_pairs: DataFrame, last_year: int) -> DataFrame:
    """Fit each fund's annual `growth` factor and count its `years` of history, using data through `last_year`."""
    previous = F.col("previous")
    actual = F.col("actual")
    log_change = F.least(
        F.greatest(F.log(actual) - F.log(previous), F.lit(-_MAX_LOG_CHANGE)),
        F.lit(_MAX_LOG_CHANGE),
    )
    is_comparable = (F.col("anio") < last_year) & (previous > 0) & (actual > 0)
    yearly = (
        yoy_pairs.filter(F.col("anio") <= last_year)
        .groupBy(*FUND_KEY, "anio")
        .agg(F.avg(F.when(is_comparable, log_change)).alias("change"))
    )
    funds = yearly.groupBy(*FUND_KEY).agg(
        F.count("change").alias("years"), F.zeroifnull(F.sum("change")).alias("change")
    )
    prior_log_growth = funds.agg(F.sum("change") / (F.sum("years") + 1)).scalar()
    growth = F.exp(
        (F.col("change") + _PRIOR_YEARS * prior_log_growth)
        / (F.col("years") + _PRIOR_YEARS)
    )
    return funds.select(*FUND_KEY, "years", growth.alias("growth"))


def _build_year_over_year_pairs(latest_lines: DataFrame) -> DataFrame:
    """Pair each monthly amount (`previous`) with the amount for the same month of the next year (`actual`)."""
    year_window = Window.partitionBy(*FUND_KEY, "cve_ent").orderBy("anio")
    is_next_year = F.lead("anio").over(year_window) - 1 == F.col("anio")
    next_amounts = F.when(is_next_year, F.lead(pack_columns(MONTHS)).over(year_window))
    keys = [*FUND_KEY, "cve_ent", "anio"]
    paired = materialize(
        latest_lines.select(*keys, *MONTHS, next_amounts.alias("next_amounts"))
    )
    actual = F.element_at("next_amounts", F.col("mes_numero"))
    monthly = unpivot_months(paired, [*keys, "next_amounts"])
    return monthly.select(
        *keys, "mes_numero", F.col("monto").alias("previous"), actual.alias("actual")
    )
