"""Oil that wells fail to give while their pumps stand still."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions import quality
from petrolake.functions.numeric import measured
from petrolake.functions.timeparts import utc_day
from petrolake.operators.downtime import pump_runs

_MICROS_PER_DAY = 86_400_000_000


def deferred_production(readings: DataFrame, landing: DataFrame) -> DataFrame:
    """Per well and month with a pump stop: seconds of downtime, first-day rate and the oil not produced.

    A stop that runs into another month counts in each month for the part that
    lies there; one that has not ended counts up to its last reading.  The rate
    is that of the well's latest valid delivery before the month's end.  Both
    inputs are folded to one row per well and month before they meet.
    """
    month_of = lambda at: F.trunc(utc_day(at), "month")
    start_of = lambda month: F.unix_date(month).cast("long") * _MICROS_PER_DAY
    stops = pump_runs(readings).where("stopped").select("well_id", "start", F.coalesce("next_start", "last").alias("end"))
    months = F.sequence(month_of("start"), month_of("end"), F.expr("INTERVAL 1 MONTH"))
    parts = stops.withColumn("month", F.explode(months))
    begins = F.greatest(F.unix_micros("start"), start_of(F.col("month")))
    ends = F.least(F.unix_micros("end"), start_of(F.add_months("month", 1)))
    standing = parts.withColumn("micros", ends - begins).where("micros > 0")
    downtime = standing.groupBy("well_id", "month").agg(F.expr("sum(micros) div 1000000").alias("downtime_seconds"))

    valid = landing.where(quality.keep_silver() & F.col("well_id").isNotNull())
    delivery = F.struct("landed_at", measured("initial_production_day1").alias("rate"))
    delivered = valid.groupBy("well_id", month_of("landed_at").alias("month")).agg(F.max(delivery).alias("delivery"))
    # Rows of the same month are peers in the window, so a delivery counts in its own month.
    latest = F.max("delivery").over(Window.partitionBy("well_id").orderBy("month"))
    both = downtime.unionByName(delivered, allowMissingColumns=True).withColumn("latest", latest)
    rate = F.col("latest.rate")
    return both.where("downtime_seconds IS NOT NULL").select(
        "well_id",
        "month",
        "downtime_seconds",
        rate.alias("initial_production_day1"),
        (rate * F.col("downtime_seconds") / 86_400).alias("deferred_oil"),
    )
