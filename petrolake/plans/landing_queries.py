"""Named queries over the landing well table.

Each function takes a session and a data folder and returns a lazy
DataFrame; nothing runs until the caller acts on it.  Queries that write
layer tables put them in a fresh folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.functions.timeparts import utc_day
from petrolake.operators import dedup, identity, kpis, quality
from petrolake.operators.engineering import fill_failure_type
from petrolake.operators.faults import fault_combinations as faults_together
from petrolake.operators.production import field_production
from petrolake.operators.redelivery import redelivery_changes
from petrolake.operators.repair import repair_wells
from petrolake.plans import explore, jobs
from petrolake.plans.tables import landing_path
from petrolake.plans.upsert import upsert_silver
from petrolake.plans.withdrawal import withdraw_deliveries
from petrolake.schemas import LANDING_COLUMNS
from petrolake.session import work_dir
from petrolake.sources.landing import read_landing, write_landing
from petrolake.sources.tables import BRONZE, GOLD, SILVER, Lake, read_table, write_table

# Example ad-hoc SQL over the silver layer: rows, flagged rows and mean index
# per failure label.
SILVER_LABEL_SQL = """
SELECT failure_type,
       count(*) AS silver_rows,
       count_if(is_anomalous) AS anomalous_rows,
       avg(productivity_index) AS avg_pi
FROM silver
GROUP BY failure_type
"""


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, landing_path(data_dir))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.to_silver(_landing(spark, data_dir))


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(work_dir(spark, "lake"))


# --- scans, filters and row-level columns --------------------------------


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing file with the schema its footer declares."""
    return _landing(spark, data_dir)


def porosity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with porosity in [0, 0.45]."""
    return quality.filter_porosity(_landing(spark, data_dir))


def pressure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with reservoir pressure above 0."""
    return quality.filter_pressure(_landing(spark, data_dir))


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the anomaly flag for label NONE and for label None."""
    return quality.flag_anomalous_both(_landing(spark, data_dir))


def productivity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the productivity index."""
    return kpis.add_productivity_index(_landing(spark, data_dir))


def failure_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with a missing failure label filled with NONE."""
    return fill_failure_type(_landing(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with ingestion time and source file."""
    return quality.add_audit_columns(_landing(spark, data_dir))


def processed_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows (landing plus audit columns) with the silver processing time."""
    return quality.add_processed_at(quality.add_audit_columns(_landing(spark, data_dir)))


# --- rankings and summaries -----------------------------------------------


def top_performing_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five silver rows with the highest productivity index."""
    return kpis.top_wells(_silver(spark, data_dir))


def top_wells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top wells as name and index rounded to two places."""
    return kpis.top_wells_report(kpis.top_wells(_silver(spark, data_dir)))


def exceptional_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top wells whose index exceeds 100."""
    return kpis.exceptional_wells(kpis.top_wells(_silver(spark, data_dir)))


def field_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver wells per failure label: count of ids and mean index."""
    return kpis.field_health_summary(_silver(spark, data_dir))


def silver_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landing rows passing the silver rules."""
    return quality.silver_row_count(_landing(spark, data_dir))


def pi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of the index per failure label, with exact counts."""
    return kpis.pi_percentiles(_silver(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten silver rows by SQL."""
    return explore.preview(spark, _silver(spark, data_dir))


def sql_over_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL over the stored silver table, here a per-label breakdown."""
    return explore.run_sql(spark, SILVER_LABEL_SQL, silver=silver_transform(spark, data_dir))


# --- de-duplication and quality reports -----------------------------------


def landing_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with exact repeats removed."""
    return dedup.exact_dedup(_landing(spark, data_dir))


def well_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently delivered landing row of each well."""
    order = ["landed_at", "landing_file"] + [
        c for c in LANDING_COLUMNS if c not in ("well_id", "landed_at", "landing_file")
    ]
    return dedup.latest_per_key(_landing(spark, data_dir), "well_id", order)


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: arrivals, rejects per rule, missing ids, repeats."""
    return quality.landing_quality_report(_landing(spark, data_dir))


def fault_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing columns that are often faulty in the same rows."""
    return faults_together(_landing(spark, data_dir))


def field_production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil that all delivered wells give per month."""
    return field_production(_landing(spark, data_dir))


def well_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which well ids stand for the same physical well."""
    return identity.well_identity(_landing(spark, data_dir))


# --- jobs that write layer tables -----------------------------------------


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing to bronze; returns the stored bronze table."""
    lake = _new_lake(spark)
    jobs.run_bronze(spark, landing_path(data_dir), lake)
    return read_table(spark, lake.uri(BRONZE, jobs.BRONZE_TABLE), lake.fmt)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing to bronze to silver; returns the stored silver table."""
    lake = _new_lake(spark)
    jobs.run_bronze(spark, landing_path(data_dir), lake)
    jobs.run_silver(spark, lake)
    return read_table(spark, lake.uri(SILVER, jobs.SILVER_TABLE), lake.fmt)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing through gold; returns the stored top-wells table."""
    lake = _new_lake(spark)
    jobs.run_bronze(spark, landing_path(data_dir), lake)
    jobs.run_silver(spark, lake)
    jobs.run_gold(spark, lake)
    return read_table(spark, lake.uri(GOLD, jobs.TOP_TABLE), lake.fmt)


def gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing through gold, then the ranking report from stored gold."""
    lake = _new_lake(spark)
    jobs.medallion_refresh(spark, landing_path(data_dir), lake)
    return jobs.gold_reports(spark, lake)["top_wells_report"]


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing through gold in one go; returns the stored health summary."""
    return jobs.medallion_refresh(spark, landing_path(data_dir), _new_lake(spark))


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bronze table written from landing, read back by location and format."""
    lake = _new_lake(spark)
    jobs.run_bronze(spark, landing_path(data_dir), lake)
    return read_table(spark, lake.uri(BRONZE, jobs.BRONZE_TABLE), lake.fmt)


def layer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows written twice to one table; the table holds them once."""
    uri = _new_lake(spark).uri(BRONZE, "landing_copy")
    rows = _landing(spark, data_dir)
    write_table(rows, uri)
    write_table(rows, uri)
    return read_table(spark, uri)


def landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows exported as landing Parquet (NaN stored as NULL), read back."""
    path = work_dir(spark, "landing_export")
    write_landing(_landing(spark, data_dir), path)
    return spark.read.parquet(path)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows failing a silver rule, with the reason, written next to silver."""
    lake = _new_lake(spark)
    uri = lake.uri(SILVER, jobs.QUARANTINE_TABLE)
    write_table(quality.quarantine_rows(_landing(spark, data_dir)), uri, lake.fmt)
    return read_table(spark, uri, lake.fmt)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing deliveries merged into a current silver table keyed by well.

    The deliveries arrive in three parts, in the order they were landed, and
    the first part arrives again at the end.
    """
    uri = _new_lake(spark).uri(SILVER, jobs.CURRENT_TABLE)
    landing = _landing(spark, data_dir)
    seconds = F.unix_seconds("landed_at")
    first, last = landing.agg(F.min(seconds), F.max(seconds)).first()
    part = F.floor(3 * (seconds - F.lit(first)) / F.lit((last or 0) - (first or 0) + 1))
    for arriving in (0, 1, 2, 0):
        upsert_silver(spark, landing.where(part == arriving), uri)
    return read_table(spark, uri)


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers stored from all deliveries, then those of April 2026 withdrawn; returns current silver."""
    lake = _new_lake(spark)
    uri = lake.uri(SILVER, jobs.CURRENT_TABLE)
    jobs.run_bronze(spark, landing_path(data_dir), lake)
    upsert_silver(spark, read_table(spark, lake.uri(BRONZE, jobs.BRONZE_TABLE), lake.fmt), uri, lake.fmt)
    jobs.run_gold(spark, lake, silver_table=jobs.CURRENT_TABLE)
    april = F.trunc(utc_day("landed_at"), "month") == F.lit("2026-04-01").cast("date")
    withdraw_deliveries(spark, lake, _landing(spark, data_dir).where(april))
    return read_table(spark, uri, lake.fmt)


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from repaired landing rows, with the names of the repaired columns."""
    lake = _new_lake(spark)
    uri = lake.uri(SILVER, jobs.REPAIRED_TABLE)
    write_table(repair_wells(_landing(spark, data_dir)), uri, lake.fmt)
    return read_table(spark, uri, lake.fmt)


def landing_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revised delivery of a well: which columns changed since the one before."""
    return redelivery_changes(_landing(spark, data_dir))


def top_wells_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery behind the stored top wells, and the furthest layer it reached."""
    lake = _new_lake(spark)
    jobs.medallion_refresh(spark, landing_path(data_dir), lake)
    return explore.top_wells_lineage(
        spark,
        bronze=read_table(spark, lake.uri(BRONZE, jobs.BRONZE_TABLE), lake.fmt),
        silver=read_table(spark, lake.uri(SILVER, jobs.SILVER_TABLE), lake.fmt),
        gold=read_table(spark, lake.uri(GOLD, jobs.TOP_TABLE), lake.fmt),
    )
