"""Telemetry derivations over de-duplicated readings (batch form).

The streaming jobs in :mod:`petrolake.streaming.telemetry` keep the same
results up to date as readings arrive; these functions compute them over a
whole readings table and serve as the batch path and as the exact answer
the streams are tested against.

A re-sent message repeats ``reading_id`` with equal values and a later
``arrived_at``; it counts once, as its earliest copy.  A reading is late when
its counted copy arrived more than ``LATE_AFTER`` after it was taken.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.numeric import is_true, measured
from petrolake.functions.timeparts import utc_day, whole_seconds_between
from petrolake.operators.dedup import first_copy_per_key

LATE_AFTER = _dt.timedelta(hours=24)
# Sketch accuracy of the approximate daily median (rank error <= n / accuracy).
MEDIAN_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-well estimate.
DISTINCT_RSD = 0.01

STATE_COLUMNS = ["well_id", "reading_id", "read_at", "pressure_bar", "temperature_c", "stroke_rate_spm"]
LATE_SCHEMA = "reading_id long, well_id string, read_at timestamp, arrived_at timestamp, lag_seconds long"
#: What the pressure reports need of a reading.
PRESSURE_COLUMNS = ["reading_id", "well_id", "read_at", "arrived_at", "pressure_bar"]


def first_copies(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: the copy that arrived first."""
    return first_copy_per_key(readings, "reading_id", "arrived_at")


def is_late(late_after: _dt.timedelta = LATE_AFTER) -> Column:
    """The reading arrived more than ``late_after`` after it was taken."""
    limit = F.lit(int(late_after.total_seconds() * 1_000_000))
    return is_true(F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("read_at")) > limit)


def pressure_valid() -> Column:
    """Well-head pressure present, not NaN and above zero (fault code -9999 fails)."""
    return is_true(measured("pressure_bar") > F.lit(0.0))


def late_readings(readings: DataFrame, late_after: _dt.timedelta = LATE_AFTER) -> DataFrame:
    """Readings whose first copy arrived late, with the lag in whole seconds."""
    return late_rows(first_copies(readings), late_after)


def late_rows(counted: DataFrame, late_after: _dt.timedelta = LATE_AFTER) -> DataFrame:
    """Late rows of already de-duplicated readings."""
    return counted.where(is_late(late_after)).select(
        "reading_id",
        "well_id",
        "read_at",
        "arrived_at",
        whole_seconds_between("read_at", "arrived_at").alias("lag_seconds"),
    )


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Counted readings whose pressure fails the positive-pressure rule."""
    return first_copies(readings).where(~pressure_valid())


def hourly_aggregates() -> list[Column]:
    """Per-hour measures: count, mean valid pressure, mean temperature and stroke rate."""
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(pressure_valid(), F.col("pressure_bar"))).alias("avg_pressure_bar"),
        F.avg(measured("temperature_c")).alias("avg_temperature_c"),
        F.avg(measured("stroke_rate_spm")).alias("avg_stroke_rate_spm"),
    ]


def hourly_stats(readings: DataFrame, late_after: _dt.timedelta = LATE_AFTER) -> DataFrame:
    """Per well and UTC hour of ``read_at``: counted, in-time readings and means.

    Copies are folded first, so lateness is judged on the counted copy.
    """
    return hourly_stats_of(first_copies(readings).where(~is_late(late_after)))


def hourly_stats_of(counted: DataFrame) -> DataFrame:
    """Hourly measures of de-duplicated, in-time readings."""
    grouped = counted.groupBy("well_id", F.window("read_at", "1 hour").alias("w"))
    return grouped.agg(*hourly_aggregates()).select(
        "well_id",
        F.col("w.start").alias("window_start"),
        "readings",
        "avg_pressure_bar",
        "avg_temperature_c",
        "avg_stroke_rate_spm",
    )


def latest_state(readings: DataFrame) -> DataFrame:
    """Per well the counted reading with the latest ``read_at``, ties to the larger id.

    The ordering struct makes ``max`` pick read time first, then reading id.
    """
    return latest_state_of(first_copies(readings))


def latest_state_of(counted: DataFrame) -> DataFrame:
    """Latest reading per well of already de-duplicated readings."""
    latest = F.max(
        F.struct("read_at", "reading_id", "pressure_bar", "temperature_c", "stroke_rate_spm")
    ).alias("s")
    return counted.groupBy("well_id").agg(latest).select(
        "well_id", "s.reading_id", "s.read_at", "s.pressure_bar", "s.temperature_c", "s.stroke_rate_spm"
    )


def daily_pressure_median(readings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per well and UTC day: exact count ``n`` and approximate median of valid pressure."""
    counted = first_copies(readings.select(*PRESSURE_COLUMNS)).where(pressure_valid())
    return counted.groupBy("well_id", utc_day("read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pressure_bar", 0.5, accuracy).alias("median_pressure_bar"),
    )


def daily_distinct_wells(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct wells, capped by the day's rows."""
    per_day = readings.groupBy(utc_day("read_at").alias("day")).agg(
        F.approx_count_distinct("well_id", rsd).alias("_est"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per_day.select("day", F.least(F.col("_est"), F.col("_rows")).cast("long").alias("wells"))


def daily_fault_share(readings: DataFrame) -> DataFrame:
    """Per well and UTC day of counted readings: readings, faulty ones and their share.

    A reading is faulty when its pressure is missing, NaN or not above zero
    (the sensor fault code included).  Partial aggregation folds each task's
    rows per well-day before the shuffle, so a chatty well costs no more.
    """
    counted = first_copies(readings.select(*PRESSURE_COLUMNS))
    grouped = counted.groupBy("well_id", utc_day("read_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~pressure_valid()).alias("fault_readings"),
    )
    return grouped.select(
        "well_id",
        "day",
        "readings",
        "fault_readings",
        (F.col("fault_readings") / F.col("readings")).alias("fault_share"),
    )


def daily_pressure_trend(readings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Per well and reporting day: median pressure, the previous reporting day's, and the change.

    The window runs over the daily aggregate, one row per well and day, so a
    well's partition holds at most one row per calendar day however many
    readings it sends.  The first reporting day of a well has NULL previous
    values.
    """
    daily = daily_pressure_median(readings, accuracy)
    by_well = Window.partitionBy("well_id").orderBy("day")
    previous = daily.select(
        "well_id",
        "day",
        "n",
        "median_pressure_bar",
        F.lag("day").over(by_well).alias("previous_day"),
        F.lag("median_pressure_bar").over(by_well).alias("previous_median_pressure_bar"),
    )
    return previous.withColumn(
        "median_change_bar", F.col("median_pressure_bar") - F.col("previous_median_pressure_bar")
    )
