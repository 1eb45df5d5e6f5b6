"""Oil that the field will give, from the decline of its delivered wells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions import engineering as eng
from petrolake.functions import quality
from petrolake.functions.numeric import measured
from petrolake.functions.timeparts import utc_day

#: Months behind the latest start that the forecast covers.
MONTHS_AHEAD = 12


def field_production(landing: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Oil of all wells per month: ``month`` (its first day), ``wells`` started by then, and ``oil``.

    A well starts on the day of its first valid delivery and declines from the
    rate of its latest one; screened-out wells give a tenth.  Oil grows in
    proportion to the rate, so wells that start on the same day are added up
    first and the months only multiply days, not wells.
    """
    valid = landing.where(quality.keep_silver() & F.col("well_id").isNotNull())
    latest = F.max(F.struct("landed_at", measured("initial_production_day1").alias("rate"), "failure_type")).alias("latest")
    wells = valid.groupBy("well_id").agg(utc_day(F.min("landed_at")).alias("start"), latest).where("latest.rate > 0")
    share = F.when(F.col("latest.failure_type") == eng.SCREENOUT, eng.SCREENOUT_DERATE).otherwise(1.0)
    starts = wells.groupBy("start").agg(F.count(F.lit(1)).alias("wells"), F.sum(F.col("latest.rate") * share).alias("rate"))

    last = F.max("start").over(Window.partitionBy())  # one row a day
    months = F.sequence(F.trunc("start", "month"), F.add_months(F.trunc(last, "month"), months_ahead), F.expr("INTERVAL 1 MONTH"))
    each = starts.withColumn("months", months).select("start", "wells", "rate", F.explode("months").alias("month"))
    given_by = lambda day: eng.cumulative_oil("rate", days=F.greatest(F.date_diff(day, "start"), F.lit(0)))
    oil = given_by(F.add_months("month", 1)) - given_by(F.col("month"))
    return each.groupBy("month").agg(F.sum("wells").alias("wells"), F.sum(oil).alias("oil"))
