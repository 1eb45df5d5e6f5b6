"""Named queries that run Structured Streaming jobs to completion.

Each query streams its input table from the data folder with an
``availableNow`` trigger and returns the table the job maintains.  The two
ingestion queries start their job a second time on the same checkpoint (a
restart, which must neither lose nor repeat rows).  The work folders are
fresh per call and lie below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.operators import deferral, drawdown
from petrolake.operators import telemetry as tel
from petrolake.operators.downtime import pump_stops, run_survival
from petrolake.operators.pressure import pressure_changes, pressure_quantiles, pressure_summaries
from petrolake.plans.tables import LANDING, READINGS, landing_path, load_readings, table_path
from petrolake.schemas import READING_SCHEMA
from petrolake.session import work_dir
from petrolake.sources.landing import read_landing
from petrolake.sources.tables import ensure_folder, read_table, replace_table, table_exists
from petrolake.streaming import daily_figures, health_history, silences
from petrolake.streaming import landing as landing_stream
from petrolake.streaming import telemetry as tstream
from petrolake.streaming.files import run_to_end, stream_location


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return stream_location(spark, table_path(data_dir, name))


def landing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing deliveries streamed into bronze; the bronze folder read back."""
    root = work_dir(spark, "landing_stream")
    bronze, checkpoint = f"{root}/bronze", f"{root}/checkpoint"
    for _ in range(2):
        folder, pattern = _source(spark, data_dir, LANDING)
        run_to_end(landing_stream.start_landing_ingest(spark, folder, bronze, checkpoint, pattern))
    return spark.read.parquet(bronze)


def _ingest_readings(spark: SparkSession, data_dir: str, root: str, runs: int = 1) -> str:
    bronze, checkpoint = f"{root}/bronze_readings", f"{root}/ingest_checkpoint"
    for _ in range(runs):
        folder, pattern = _source(spark, data_dir, READINGS)
        run_to_end(tstream.start_readings_ingest(spark, folder, bronze, checkpoint, pattern))
    return ensure_folder(spark, bronze)


def telemetry_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading messages streamed into bronze, one row per reading id."""
    root = work_dir(spark, "telemetry")
    return tstream.read_bronze_readings(spark, _ingest_readings(spark, data_dir, root, runs=2))


def telemetry_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose first copy arrived more than a day late, kept in their own table."""
    root = work_dir(spark, "telemetry")
    bronze = _ingest_readings(spark, data_dir, root)
    late = f"{root}/late_readings"
    run_to_end(tstream.start_late_readings(spark, bronze, late, f"{root}/late_checkpoint"))
    return spark.read.schema(tel.LATE_SCHEMA).parquet(ensure_folder(spark, late))


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with missing, NaN or non-positive pressure, kept in a quarantine table."""
    root = work_dir(spark, "telemetry")
    bronze = _ingest_readings(spark, data_dir, root)
    rejected = f"{root}/quarantine"
    run_to_end(tstream.start_quarantine(spark, bronze, rejected, f"{root}/quarantine_checkpoint"))
    return spark.read.schema(READING_SCHEMA).parquet(ensure_folder(spark, rejected))


def telemetry_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table: the latest reading of each well."""
    root = work_dir(spark, "telemetry")
    bronze = _ingest_readings(spark, data_dir, root)
    state = f"{root}/latest_state"
    run_to_end(tstream.start_latest_state(spark, bronze, state, f"{root}/state_checkpoint"))
    if not table_exists(spark, state):  # no reading has arrived yet
        return tel.latest_state_of(load_readings(spark, data_dir).limit(0))
    return read_table(spark, state).select(*tel.STATE_COLUMNS)


def telemetry_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and hour: count and means of in-time readings."""
    root = work_dir(spark, "telemetry")
    bronze = _ingest_readings(spark, data_dir, root)
    stats = f"{root}/hourly_stats"
    run_to_end(tstream.start_hourly_stats(spark, bronze, stats, f"{root}/stats_checkpoint"))
    return tstream.read_hourly_stats(spark, stats)


def telemetry_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms of wells that sent nothing for over a week, as of the latest arrival of any message."""
    root = work_dir(spark, "telemetry")
    bronze, alarms = _ingest_readings(spark, data_dir, root), f"{root}/silence"
    for _ in range(2):
        run_to_end(silences.start_silence_alarms(spark, bronze, alarms, f"{root}/silence_checkpoint"))
    readings = load_readings(spark, data_dir)
    if not table_exists(spark, f"{alarms}/{silences.SPELLS}"):  # no reading has arrived yet
        return silences.silences(silences.spells_of(readings), None)
    silences.refresh_alarms(spark, alarms, readings.agg(F.max("arrived_at")).first()[0])
    return read_table(spark, f"{alarms}/{silences.ALARMS}")


def telemetry_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings carried through bronze and silver into the gold table of daily field figures."""
    root = work_dir(spark, "telemetry")
    silver, gold = f"{root}/silver_readings", f"{root}/daily_figures"
    bronze = _ingest_readings(spark, data_dir, root)
    run_to_end(daily_figures.start_silver_readings(spark, bronze, silver, f"{root}/silver_checkpoint"))
    for _ in range(2):
        run_to_end(daily_figures.start_daily_figures(spark, silver, gold, f"{root}/gold_checkpoint"))
    if not table_exists(spark, gold):  # no valid reading has arrived yet
        daily_figures.refresh_days(spark, tstream.stored_readings(spark, silver), silver, gold)
    return read_table(spark, gold)


def field_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells and mean index per day and failure label, kept as deliveries stream in."""
    root = work_dir(spark, "health_history")
    for _ in range(2):
        folder, pattern = _source(spark, data_dir, LANDING)
        run_to_end(health_history.start_health_history(spark, folder, f"{root}/health", f"{root}/checkpoint", pattern))
    return read_table(spark, f"{root}/health/{health_history.HISTORY}")


def pressure_quantiles_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pressure quantiles of each well, from stored daily summaries."""
    uri = f"{work_dir(spark, 'pressure')}/daily_summaries"
    replace_table(pressure_summaries(load_readings(spark, data_dir)), uri)
    return pressure_quantiles(read_table(spark, uri), F.trunc("day", "month"), "month")


def pressure_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a well's pressure moved to a new lasting level."""
    return pressure_changes(load_readings(spark, data_dir))


def pump_run_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long pumps run before they stop, unfinished runs included."""
    return run_survival(load_readings(spark, data_dir))


def telemetry_pressure_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median well-head pressure per well."""
    return tel.daily_pressure_median(load_readings(spark, data_dir))


def telemetry_distinct_wells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reporting wells per day."""
    return tel.daily_distinct_wells(load_readings(spark, data_dir))


def telemetry_fault_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and day: counted readings, faulty readings and their share."""
    return tel.daily_fault_share(load_readings(spark, data_dir))


def telemetry_pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and reporting day: approximate median pressure and its change since the previous day."""
    return tel.daily_pressure_trend(load_readings(spark, data_dir))


def pump_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pump stop of every well, with its duration."""
    return pump_stops(load_readings(spark, data_dir))


def drawdown_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and day: flowing pressure, and first-day rate over drawdown."""
    return drawdown.drawdown_productivity(load_readings(spark, data_dir), read_landing(spark, landing_path(data_dir)))


def deferred_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and month: downtime of the pump and the oil not produced in it."""
    return deferral.deferred_production(load_readings(spark, data_dir), read_landing(spark, landing_path(data_dir)))
