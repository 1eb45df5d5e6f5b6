"""Field health by day, kept up to date as landing deliveries stream in.

Three tables are kept in the lake's table format:

- ``wells``: each well's current row, from its latest valid delivery;
- ``changes``: per day and failure type, how many wells joined and left it and
  what productivity index they took along;
- ``history``: the running sums of the changes, which is what reports read.

A delivery only adds changes on its own day, so earlier days never change.  A
micro-batch writes its changes before it moves the wells, and changes carry the
number of the last batch in them.  A batch that is replayed after a failure
therefore counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions import kpi, quality
from petrolake.functions.timeparts import utc_day
from petrolake.schemas import LANDING_SCHEMA
from petrolake.sources.tables import read_table, replace_table, table_exists
from petrolake.streaming.files import file_stream

WELLS, CHANGES, HISTORY = "wells", "changes", "history"
#: Sums of the index are kept exact, so that wells leaving a group leave nothing behind.
EXACT = "decimal(38,15)"
SUMS = ["wells", "pi_sum", "pi_count"]


def wells_by_day(deliveries: DataFrame) -> DataFrame:
    """Each well's ``state`` at the end of each UTC day on which it had a valid delivery.

    Of several deliveries the latest stays; ties go to the greater index, then
    to the greater failure type.
    """
    valid = deliveries.where(quality.keep_silver() & F.col("well_id").isNotNull())
    state = F.struct("landed_at", kpi.productivity_index().alias("productivity_index"), "failure_type")
    return valid.groupBy("well_id", utc_day("landed_at").alias("day")).agg(F.max(state).alias("state"))


def _move(state: Column, sign: int) -> Column:
    """A well that joins (1) or leaves (-1) the group of its failure type."""
    index = state["productivity_index"]
    return F.struct(
        state["failure_type"].alias("failure_type"),
        F.lit(sign).cast("long").alias("wells"),
        (F.coalesce(index.try_cast(EXACT), F.lit(0)) * sign).cast(EXACT).alias("pi_sum"),
        (index.isNotNull().cast("long") * sign).alias("pi_count"),
    )


def health_changes(days: DataFrame, wells: DataFrame | None) -> DataFrame:
    """Who joins and who leaves each group on each day, given the wells' states before."""
    if wells is None:
        known = days.withColumn("known", F.lit(None).cast(days.schema["state"].dataType))
    else:
        known = days.join(wells.select("well_id", F.col("state").alias("known")), "well_id", "left")
    newer = known.where("known IS NULL OR state > known")
    before = F.coalesce(F.lag("state").over(Window.partitionBy("well_id").orderBy("day")), F.col("known"))
    moves = newer.select("day", "state", before.alias("before")).select(
        "day", F.explode(F.array(F.when(F.col("before").isNotNull(), _move(F.col("before"), -1)), _move(F.col("state"), 1))).alias("move")
    )
    return moves.where("move IS NOT NULL").select("day", "move.*")


def history_of(changes: DataFrame) -> DataFrame:
    """Wells and mean index per day and failure type: ``day``, ``failure_type``, ``total_wells``, ``avg_pi``."""
    ordered = Window.partitionBy("failure_type").orderBy("day")
    last_day = changes.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("day").over(ordered), 1), F.lit(last_day).cast("date"))
    standing = changes.select("day", "failure_type", *[F.sum(c).over(ordered).alias(c) for c in SUMS], until.alias("until")).where("wells > 0")
    each_day = standing.withColumn("day", F.explode(F.sequence("day", "until")))
    mean = F.try_divide(F.col("pi_sum").cast("double"), F.col("pi_count"))
    landed = changes.select("day").distinct()
    return each_day.join(landed, "day", "left_semi").select("day", "failure_type", F.col("wells").alias("total_wells"), mean.alias("avg_pi"))


def apply_deliveries(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, fmt: str = "parquet") -> None:
    """Bring the three tables below ``folder`` up to date with one batch of deliveries."""
    wells_uri, changes_uri = f"{folder}/{WELLS}", f"{folder}/{CHANGES}"
    wells = read_table(spark, wells_uri, fmt) if table_exists(spark, wells_uri) else None
    changes = read_table(spark, changes_uri, fmt) if table_exists(spark, changes_uri) else None
    days = wells_by_day(batch).persist()
    try:
        if changes is None or (changes.agg(F.max("batch_id")).first()[0] or 0) < batch_id:
            # A day without valid deliveries is remembered by a change of nothing.
            landed = batch.select(utc_day("landed_at").alias("day"), F.lit(None).cast("string").alias("failure_type"), *[F.lit(0).alias(c) for c in SUMS]).distinct()
            added = health_changes(days, wells).unionByName(landed)
            if changes is not None:
                added = added.unionByName(changes.drop("batch_id"))
            summed = added.groupBy("day", "failure_type").agg(*[F.sum(c).cast(EXACT if c == "pi_sum" else "long").alias(c) for c in SUMS])
            replace_table(summed.withColumn("batch_id", F.lit(batch_id)), changes_uri, fmt)
        latest = days.select("well_id", "state")
        latest = latest if wells is None else latest.unionByName(wells)
        replace_table(latest.groupBy("well_id").agg(F.max("state").alias("state")), wells_uri, fmt)
    finally:
        days.unpersist()
    replace_table(history_of(read_table(spark, changes_uri, fmt)), f"{folder}/{HISTORY}", fmt)


def start_health_history(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    checkpoint: str,
    pattern: str | None = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Follow landing deliveries, in the order they landed, and keep the tables below ``folder``."""
    deliveries = file_stream(spark, landing_folder, LANDING_SCHEMA, pattern, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(batch.sparkSession, batch, batch_id, folder, fmt)

    writer = deliveries.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
