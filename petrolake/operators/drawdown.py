"""Productivity over drawdown, with the flowing pressure taken from telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions import quality
from petrolake.functions.numeric import measured
from petrolake.functions.timeparts import utc_day
from petrolake.operators.telemetry import PRESSURE_COLUMNS, first_copies, pressure_valid


def drawdown_productivity(readings: DataFrame, landing: DataFrame) -> DataFrame:
    """Per well and day: mean flowing pressure, and first-day rate over reservoir minus flowing pressure.

    Reservoir pressure and rate are those of the well's latest valid delivery
    up to the end of the day.  Both inputs are folded to one row per well and
    day before they meet, and a running maximum carries deliveries forward.
    """
    used = first_copies(readings.select(*PRESSURE_COLUMNS)).where(pressure_valid())
    flowing = used.groupBy("well_id", utc_day("read_at").alias("day")).agg(F.avg("pressure_bar").alias("flowing_pressure"))
    delivery = F.struct("landed_at", measured("initial_production_day1").alias("rate"), F.col("reservoir_pressure").alias("pressure"))
    valid = landing.where(quality.keep_silver() & F.col("well_id").isNotNull())
    delivered = valid.groupBy("well_id", utc_day("landed_at").alias("day")).agg(F.max(delivery).alias("delivery"))
    # Rows of the same day are peers in the window, so a day's own delivery counts.
    latest = F.max("delivery").over(Window.partitionBy("well_id").orderBy("day"))
    days = flowing.unionByName(delivered, allowMissingColumns=True).withColumn("latest", latest).where(F.col("flowing_pressure").isNotNull())
    drawdown = F.col("latest.pressure") - F.col("flowing_pressure")
    return days.select(
        "well_id",
        "day",
        "flowing_pressure",
        F.col("latest.pressure").alias("reservoir_pressure"),
        F.col("latest.rate").alias("initial_production_day1"),
        F.when(drawdown > 0, F.col("latest.rate") / drawdown).alias("productivity_index"),
    )
