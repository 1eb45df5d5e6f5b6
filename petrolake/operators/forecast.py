"""Forecast against delivery: how well completion designs predict delivered wells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions.numeric import measured
from petrolake.operators.dedup import latest_per_key
from petrolake.operators.engineering import add_forecast
from petrolake.plans.upsert import merge_current, valid_delivery_rows

ERROR_COLUMNS = [
    "well_id",
    "design_id",
    "revision",
    "forecast_initial_rate",
    "delivered_initial_rate",
    "rate_ratio",
    "rate_error",
]


def latest_forecasts(designs: DataFrame) -> DataFrame:
    """Per well the forecast rate of the design with the highest revision (then latest issue time, then id).

    Rates are computed before designs are compared, so only they are shuffled.
    """
    order = ["revision", "designed_at", "design_id", "forecast_initial_rate"]
    rates = add_forecast(designs).withColumnRenamed("initial_production_day1", "forecast_initial_rate")
    return latest_per_key(rates.select("well_id", *order), "well_id", order)


def forecast_error(designs: DataFrame, landing: DataFrame) -> DataFrame:
    """Per well with a design and a valid delivery: forecast and delivered first-day rate.

    Both sides are reduced to one row per well by aggregations on
    ``well_id`` before the join, so the join reuses that partitioning and no
    well's history is gathered in one task.  ``rate_ratio`` is delivered over
    forecast (NULL for a zero or missing forecast); ``rate_error`` is
    delivered minus forecast.
    """
    forecast = latest_forecasts(designs).drop("designed_at")
    delivered = merge_current(None, valid_delivery_rows(landing)).select(
        "well_id", measured("initial_production_day1").alias("delivered_initial_rate")
    )
    joined = forecast.join(delivered, "well_id")
    forecast_rate, delivered_rate = F.col("forecast_initial_rate"), F.col("delivered_initial_rate")
    return joined.select(
        "well_id",
        "design_id",
        "revision",
        "forecast_initial_rate",
        "delivered_initial_rate",
        F.try_divide(delivered_rate, forecast_rate).alias("rate_ratio"),
        (delivered_rate - forecast_rate).alias("rate_error"),
    )
