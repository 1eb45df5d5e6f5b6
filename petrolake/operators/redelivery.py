"""What changed between consecutive deliveries of a well."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.numeric import measured
from petrolake.schemas import WELL_COLUMNS

COMPARED = WELL_COLUMNS[1:]


def redelivery_changes(landing: DataFrame) -> DataFrame:
    """Per delivery of a well that differs from the one before: the names of the changed columns.

    Rows of a well with the same landing time are one delivery, which has each
    column's greatest value.  They are folded inside each task before the
    shuffle, so the window holds one row per well and landing time.
    """
    doubles = {name for name, kind in landing.dtypes if kind == "double"}
    greatest = [F.max(measured(c) if c in doubles else F.col(c)).alias(c) for c in COMPARED]
    deliveries = landing.where(F.col("well_id").isNotNull()).groupBy("well_id", "landed_at").agg(*greatest)
    previous = F.lag(F.struct("landed_at", *COMPARED)).over(Window.partitionBy("well_id").orderBy("landed_at"))
    compared = deliveries.withColumn("previous", previous).where(F.col("previous").isNotNull())
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("previous")[c]), F.lit(c)) for c in COMPARED]))
    rows = compared.select("well_id", "landed_at", F.col("previous.landed_at").alias("previous_landed_at"), changed.alias("changed_columns"))
    return rows.where(F.size("changed_columns") > 0)
