"""Pump stops and pump runs found in stroke-rate telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from petrolake.functions.numeric import measured
from petrolake.functions.timeparts import utc_day, whole_seconds_between
from petrolake.operators.telemetry import first_copies

STROKE_COLUMNS = ["reading_id", "well_id", "read_at", "arrived_at", "stroke_rate_spm"]


def _run_number(ordered: WindowSpec) -> Column:
    """Numbers the unbroken runs of equal ``stopped``; to be summed over the same window."""
    return F.when(F.col("stopped").eqNullSafe(F.lag("stopped").over(ordered)), 0).otherwise(1)


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fold unbroken runs of pumping or standing still into one row each."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    numbered = rows.withColumn("new", _run_number(ordered)).withColumn("run", F.sum("new").over(ordered))
    return numbered.groupBy(*keys, "run", "stopped").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("moments").alias("moments")).drop("run")


def pump_runs(readings: DataFrame) -> DataFrame:
    """Unbroken runs of pumping or standing still (``stopped``) with their ``start``, ``last`` moment and ``next_start``.

    Copies of a reading count once, and readings of a well taken at the same
    time form one moment with their greatest stroke rate.  Runs are first found
    within each day and then joined across days, so a busy well is spread over
    many tasks and only its changes between pumping and standing still meet in
    one.
    """
    valid = first_copies(readings.select(*STROKE_COLUMNS)).where(measured("stroke_rate_spm") >= 0)
    moment = (F.max("stroke_rate_spm") == 0).alias("stopped"), F.first("read_at").alias("last"), F.lit(1).cast("long").alias("moments")
    moments = valid.groupBy("well_id", F.col("read_at").alias("start")).agg(*moment)
    daily = _runs(moments.withColumn("day", utc_day("start")), ["well_id", "day"]).drop("day")
    whole = _runs(daily, ["well_id"])
    return whole.withColumn("next_start", F.lead("start").over(Window.partitionBy("well_id").orderBy("start")))


def pump_stops(readings: DataFrame) -> DataFrame:
    """Every pump stop: start, restart, number of moments and whole seconds of downtime."""
    stops = pump_runs(readings).where("stopped")
    return stops.select("well_id", F.col("start").alias("stopped_at"), F.col("next_start").alias("restarted_at"), "moments", whole_seconds_between("start", "next_start").alias("downtime_seconds"))


def run_survival(readings: DataFrame) -> DataFrame:
    """Share of pump runs that last longer than a number of days (product-limit estimate).

    Returns ``run_days``, ``at_risk`` (runs at least that long), ``ended`` (those
    that stopped then) and ``survival``.  Runs that have not ended count as long
    as they are known to last.  The windows run over one row for each length.
    """
    runs = pump_runs(readings).where("NOT stopped")
    days = F.floor(whole_seconds_between("start", F.coalesce("next_start", "last")) / F.lit(86_400))
    lengths = runs.groupBy(days.alias("run_days")).agg(F.count(F.lit(1)).alias("n"), F.count("next_start").alias("ended"))
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("run_days")))).where("ended > 0")
    stays = (1 - F.col("ended") / F.col("at_risk")).alias("stays")
    survival = F.product("stays").over(Window.orderBy("run_days"))
    return at_risk.select("run_days", "at_risk", "ended", stays).withColumn("survival", survival).drop("stays")
