"""Alarms for wells that stopped sending telemetry, kept as readings stream in.

A well's readings are folded into spells of contact: stretches without a gap
longer than the limit.  Silences are the gaps between spells, and the time since
the last one.  Spells merge the same way in any order and any number of times.
So a reading that arrives late shortens or removes an alarm raised before, and a
batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions.timeparts import whole_seconds_between
from petrolake.operators.telemetry import is_late
from petrolake.sources.tables import read_table, replace_table, table_exists
from petrolake.streaming.telemetry import bronze_reading_stream

SILENT_AFTER = _dt.timedelta(days=7)
SPELLS, ALARMS = "spells", "alarms"


def _micros(span: _dt.timedelta) -> int:
    return span // _dt.timedelta(microseconds=1)


def spells_of(readings: DataFrame, silent_after: _dt.timedelta = SILENT_AFTER) -> DataFrame:
    """Reduce readings to at most one spell for each stretch of ``silent_after``: ``well_id``, ``since``, ``until``."""
    stretch = F.floor(F.unix_micros("read_at") / F.lit(_micros(silent_after)))
    return readings.groupBy("well_id", stretch.alias("stretch")).agg(F.min("read_at").alias("since"), F.max("read_at").alias("until")).drop("stretch")


def joined_spells(spells: DataFrame, silent_after: _dt.timedelta = SILENT_AFTER) -> DataFrame:
    """Join spells of a well that overlap or lie close enough."""
    ordered = Window.partitionBy("well_id").orderBy("since", "until")
    reached = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("since") - F.unix_micros(reached) > _micros(silent_after), F.lit(False))
    numbered = spells.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("well_id", "spell").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("spell")


def silences(spells: DataFrame, now: _dt.datetime | None, silent_after: _dt.timedelta = SILENT_AFTER) -> DataFrame:
    """Every silence between joined spells, and open ones at the time ``now``.

    Returns ``well_id``, ``silent_since``, ``resumed_at`` and
    ``silence_seconds``; the last two are NULL while the well is silent.
    """
    resumed = F.lead("since").over(Window.partitionBy("well_id").orderBy("since"))
    gaps = spells.select("well_id", F.col("until").alias("silent_since"), resumed.alias("resumed_at"))
    open_now = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("silent_since") > _micros(silent_after)
    return gaps.where(F.col("resumed_at").isNotNull() | open_now).withColumn("silence_seconds", whole_seconds_between("silent_since", "resumed_at"))


def refresh_alarms(spark: SparkSession, folder: str, now: _dt.datetime, silent_after: _dt.timedelta = SILENT_AFTER, fmt: str = "parquet") -> None:
    """Raise and close alarms as of ``now``; a scheduler may call this between batches, when nothing arrives at all."""
    replace_table(silences(read_table(spark, f"{folder}/{SPELLS}", fmt), now, silent_after), f"{folder}/{ALARMS}", fmt)


def merge_spells(spark: SparkSession, counted: DataFrame, folder: str, silent_after: _dt.timedelta = SILENT_AFTER, fmt: str = "parquet") -> None:
    """Fold counted readings into the stored spells; readings that arrived over a day late are left out."""
    uri = f"{folder}/{SPELLS}"
    spells = spells_of(counted.where(~is_late()), silent_after)
    if table_exists(spark, uri):
        spells = spells.unionByName(read_table(spark, uri, fmt))
    replace_table(joined_spells(spells, silent_after), uri, fmt)


def start_silence_alarms(
    spark: SparkSession,
    bronze_path: str,
    folder: str,
    checkpoint: str,
    silent_after: _dt.timedelta = SILENT_AFTER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Follow the bronze readings and keep the alarms below ``folder``.

    The clock of a batch is its latest arrival, so alarms of silent wells are
    raised as soon as other wells' readings show that the time has passed.
    """
    readings = bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_spells(session, batch, folder, silent_after, fmt)
        refresh_alarms(session, folder, batch.agg(F.max("arrived_at")).first()[0], silent_after, fmt)

    writer = readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
