"""Daily field figures for dashboards, carried from bronze readings through silver as they stream in.

Silver is appended by Spark's exactly-once sink.  Each batch of new silver
readings then has the figures of its days computed again from stored silver,
which is partitioned by day, so a replayed batch changes nothing and other days
are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petrolake.functions.numeric import measured
from petrolake.operators.telemetry import pressure_valid
from petrolake.sources.tables import ensure_folder, read_table, replace_table, table_exists
from petrolake.streaming.files import file_stream
from petrolake.streaming.telemetry import BRONZE_READING_SCHEMA, READ_DAY, bronze_reading_stream, stored_readings

MEASURES = ("pressure_bar", "temperature_c", "stroke_rate_spm")


def daily_figures(silver: DataFrame) -> DataFrame:
    """Readings, wells, pumping wells and mean measures per day of silver readings.

    Readings are first added up by well and day, so counting distinct wells
    needs no more than one row for each.
    """
    sums = [f(measured(c)).alias(f"{c}_{name}") for c in MEASURES for name, f in (("sum", F.sum), ("n", F.count))]
    by_well = silver.groupBy(F.col(READ_DAY).alias("day"), "well_id").agg(F.count(F.lit(1)).alias("readings"), F.max(measured("stroke_rate_spm")).alias("fastest"), *sums)
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(f"avg_{c}") for c in MEASURES]
    return by_well.groupBy("day").agg(
        F.sum("readings").alias("readings"), F.count("well_id").alias("wells"), F.count(F.when(F.col("fastest") > 0, F.col("well_id"))).alias("pumping_wells"), *means
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_silver_readings(
    spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append readings with a valid pressure to silver, partitioned by day."""
    valid = bronze_reading_stream(spark, bronze_path, max_files_per_trigger, fmt).where(pressure_valid())
    writer = valid.writeStream.format(fmt).partitionBy(READ_DAY).option("checkpointLocation", checkpoint).option("path", silver_path)
    return _trigger(writer, available_now).start()


def refresh_days(spark: SparkSession, days: DataFrame, silver_path: str, gold_path: str, fmt: str = "parquet") -> None:
    """Compute the figures of some days (column ``read_day``) again from stored silver.

    Without a gold table yet, all stored days are computed and ``days`` is not read.
    Readings without a day are left out.
    """
    silver = stored_readings(spark, silver_path, fmt)
    if table_exists(spark, gold_path):
        wanted = [r[0] for r in days.select(READ_DAY).distinct().collect()]  # the days of one batch: a short list that prunes partitions
        others = read_table(spark, gold_path, fmt).where(~F.col("day").isin(wanted))
        fresh = daily_figures(silver.where(F.col(READ_DAY).isin(wanted))).unionByName(others)
    else:
        fresh = daily_figures(silver.where(F.col(READ_DAY).isNotNull()))
    replace_table(fresh, gold_path, fmt)


def start_daily_figures(
    spark: SparkSession, silver_path: str, gold_path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Follow silver readings and keep the gold table of daily figures."""
    silver = file_stream(spark, ensure_folder(spark, silver_path), BRONZE_READING_SCHEMA, None, max_files_per_trigger, fmt)
    # A batch only tells which days to compute, and Spark reads all columns of a batch that its stream selects.
    days = silver.select(READ_DAY)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_days(batch.sparkSession, batch, silver_path, gold_path, fmt)

    return _trigger(days.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), available_now).start()
