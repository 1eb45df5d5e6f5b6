"""Streaming telemetry: exact ingestion into bronze, then derived tables.

Ingestion (:func:`start_readings_ingest`) turns reading messages into a
bronze readings table that holds each ``reading_id`` exactly once, as its
first-arrived copy, however the stream is cut into batches and restarted:

1. a micro-batch is reduced to the first-arrived copy of each id;
2. ids already stored are removed by an anti-join against bronze, which reads
   its id column and nothing else, so a reused id counts once whatever day it
   claims.  The stream itself keeps no state;
3. the rest is appended, partitioned by the UTC day of ``read_at``.  A batch
   replayed after a failure finds its rows already stored.

Derived streams read the bronze folder as a file stream (each bronze file
holds distinct, first-arrived readings) and keep their own tables:
late readings and rejected readings are appended through the exactly-once
file sink; each batch's latest reading per well is folded into the
current-state table (a maximum, so replays change nothing); the hourly
statistics keep each batch's per-hour sums, which reading adds up.  None of
the derived streams keeps aggregation state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions.numeric import measured
from petrolake.functions.timeparts import utc_day, utc_hour_start
from petrolake.operators import telemetry as tel
from petrolake.schemas import INGESTED_AT, READING_COLUMNS, READING_SCHEMA
from petrolake.sources.tables import FILE_FORMATS, ensure_folder, read_table, replace_table, table_exists
from petrolake.streaming.files import file_stream

READ_DAY = "read_day"
BRONZE_READING_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [T.StructField(INGESTED_AT, T.TimestampType()), T.StructField(READ_DAY, T.DateType())]
)
BRONZE_READING_COLUMNS = READING_COLUMNS + [INGESTED_AT]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def append_new_readings(spark: SparkSession, batch: DataFrame, bronze_path: str, fmt: str = "parquet", ids_repeat_day: bool = False) -> None:
    """Append the readings of ``batch`` whose ids bronze does not hold yet."""
    counted = tel.first_copies(batch).withColumn(READ_DAY, utc_day("read_at")).persist()
    try:
        fresh = counted
        if table_exists(spark, bronze_path):
            stored = stored_readings(spark, bronze_path, fmt)
            if ids_repeat_day:
                # The distinct event days of one micro-batch: a short list that
                # turns into partition filters on the bronze scan.
                days = [r[READ_DAY] for r in counted.select(READ_DAY).distinct().collect()]
                stored = stored.where(F.col(READ_DAY).isin(days))
            fresh = counted.join(stored.select("reading_id"), "reading_id", "left_anti")
        out = fresh.select(*READING_COLUMNS, F.current_timestamp().alias(INGESTED_AT), READ_DAY)
        # Rebalance on the day so each day lands in few files; adaptive
        # execution still splits a day that holds a large share of the batch.
        out.hint("rebalance", READ_DAY).write.format(fmt).mode("append").partitionBy(READ_DAY).save(bronze_path)
    finally:
        counted.unpersist()


def start_readings_ingest(
    spark: SparkSession,
    source_folder: str,
    bronze_path: str,
    checkpoint: str,
    pattern: str | None = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    ids_repeat_day: bool = False,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Stream reading messages into the de-duplicated bronze readings table.

    Messages are expected in the order of ``arrived_at``.  Copies with equal
    arrival times count as the one seen in the earliest batch.  ``fmt`` is the
    table format of bronze.  Where senders never reuse an id for a reading of
    another day, ``ids_repeat_day=True`` gives the same table and looks for
    stored copies in the days of the batch only.
    """
    messages = file_stream(spark, source_folder, READING_SCHEMA, pattern, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_readings(batch.sparkSession, batch, bronze_path, fmt, ids_repeat_day)

    return _trigger(messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), available_now).start()


def stored_readings(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """The bronze readings table with all stored columns."""
    reader = spark.read.format(fmt)
    return (reader.schema(BRONZE_READING_SCHEMA) if fmt in FILE_FORMATS else reader).load(bronze_path)


def read_bronze_readings(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """The bronze readings table with its declared columns."""
    return stored_readings(spark, bronze_path, fmt).select(*BRONZE_READING_COLUMNS)


def read_hourly_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Hourly statistics: reading count and the mean of each measure (NULL over no values)."""
    batches = spark.read.schema(HOURLY_SCHEMA).parquet(ensure_folder(spark, stats_path))
    stored = batches.groupBy(*HOUR_KEYS).agg(*[F.sum(c).alias(c) for c in HOUR_SUMS])
    return stored.select(
        "well_id",
        "window_start",
        "readings",
        F.try_divide(F.col("pressure_sum"), F.col("pressure_n")).alias("avg_pressure_bar"),
        F.try_divide(F.col("temperature_sum"), F.col("temperature_n")).alias("avg_temperature_c"),
        F.try_divide(F.col("stroke_sum"), F.col("stroke_n")).alias("avg_stroke_rate_spm"),
    )


def bronze_reading_stream(spark: SparkSession, bronze_path: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """New bronze readings as a stream; ``fmt`` is the table format of bronze."""
    return file_stream(spark, ensure_folder(spark, bronze_path), BRONZE_READING_SCHEMA, None, max_files_per_trigger, fmt)


def start_late_readings(
    spark: SparkSession,
    bronze_path: str,
    late_path: str,
    checkpoint: str,
    late_after: _dt.timedelta = tel.LATE_AFTER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """In the table format ``fmt``, append readings that arrived more than ``late_after`` after they were taken."""
    late = tel.late_rows(bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt), late_after)
    writer = late.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", late_path)
    return _trigger(writer, available_now).start()


def start_quarantine(
    spark: SparkSession,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """In the table format ``fmt``, append readings whose pressure fails the positive-pressure rule."""
    rejected = bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt).where(~tel.pressure_valid()).select(*READING_COLUMNS)
    writer = (
        rejected.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", quarantine_path)
    )
    return _trigger(writer, available_now).start()


def merge_latest(spark: SparkSession, latest: DataFrame, state_path: str, fmt: str = "parquet") -> None:
    """Fold per-well latest readings into the current-state table.

    "Latest" is a maximum over ``(read_at, reading_id)``, so merging the same
    batch twice, or batches in any order, leaves the same table: a replayed
    micro-batch changes nothing.  The stored rows stay in place until the
    merged ones are written.
    """
    latest = latest.select(*tel.STATE_COLUMNS)
    if table_exists(spark, state_path):
        latest = tel.latest_state_of(read_table(spark, state_path, fmt).select(*tel.STATE_COLUMNS).unionByName(latest))
    replace_table(latest, state_path, fmt)


def start_latest_state(
    spark: SparkSession,
    bronze_path: str,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep the latest reading per well as new bronze readings arrive.

    Each micro-batch is reduced to one row per well and folded into the
    current-state table, whose size is bounded by the number of wells; the
    stream keeps no aggregation state of its own.
    """
    readings = bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, tel.latest_state_of(batch), state_path, fmt)

    writer = readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


HOUR_KEYS = ["well_id", "window_start"]
# Mergeable per-hour sums: adding two of them gives the sums of the union.
HOUR_SUMS = ["readings", "pressure_sum", "pressure_n", "temperature_sum", "temperature_n", "stroke_sum", "stroke_n"]
BATCH = "batch_id"
HOURLY_SCHEMA = (
    "well_id string, window_start timestamp, readings long, pressure_sum double, pressure_n long, "
    f"temperature_sum double, temperature_n long, stroke_sum double, stroke_n long, {BATCH} long"
)


def hourly_partials(counted: DataFrame) -> DataFrame:
    """Per well and UTC hour: reading count and sums and counts of each measure."""
    pressure = F.when(tel.pressure_valid(), F.col("pressure_bar"))
    temperature, stroke = measured("temperature_c"), measured("stroke_rate_spm")
    return counted.groupBy("well_id", utc_hour_start("read_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(pressure).alias("pressure_sum"),
        F.count(pressure).alias("pressure_n"),
        F.sum(temperature).alias("temperature_sum"),
        F.count(temperature).alias("temperature_n"),
        F.sum(stroke).alias("stroke_sum"),
        F.count(stroke).alias("stroke_n"),
    )


def merge_hourly(spark: SparkSession, partials: DataFrame, stats_path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Store one micro-batch's hourly sums under its batch id.

    Reading adds the batches up.  A batch that is replayed after a failure
    overwrites only itself, so no reading counts twice.
    """
    partials.select(*HOUR_KEYS, *HOUR_SUMS).write.format(fmt).mode("overwrite").save(f"{stats_path}/{BATCH}={batch_id}")


def start_hourly_stats(
    spark: SparkSession,
    bronze_path: str,
    stats_path: str,
    checkpoint: str,
    late_after: _dt.timedelta = tel.LATE_AFTER,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keep per-well hourly statistics of in-time readings.

    Each micro-batch of new bronze readings is folded into per-hour sums, which
    are stored under the batch's id and never rewritten.  The stream keeps no
    aggregation state, so nothing grows with the number of hours seen.
    """
    readings = bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt).where(~tel.is_late(late_after))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_hourly(batch.sparkSession, hourly_partials(batch), stats_path, batch_id, fmt)

    writer = readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
