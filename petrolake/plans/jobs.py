"""Batch jobs of the well lakehouse: landing -> bronze -> silver -> gold.

Each job reads the table the previous job wrote and replaces its own output
whole, so rerunning a job (or the chain, after a stop) never duplicates
rows.  Jobs take the session and a :class:`~petrolake.sources.Lake`; nothing
is collected to the driver except the silver row count, read from the
footers of the written table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from petrolake.functions import kpi, quality
from petrolake.operators import kpis
from petrolake.operators.quality import add_audit_columns, add_processed_at, quarantine_rows
from petrolake.sources.landing import read_complete_landing
from petrolake.sources.tables import BRONZE, GOLD, SILVER, Lake, read_table, write_table

BRONZE_TABLE = "well_data"
SILVER_TABLE = "well_data_cleaned"
CURRENT_TABLE = "wells_current"
QUARANTINE_TABLE = "well_data_rejected"
REPAIRED_TABLE = "well_data_repaired"
TOP_TABLE = "top_performing_wells"
HEALTH_TABLE = "field_health_summary"


def bronze_rows(spark: SparkSession, landing_path: str, at: _dt.datetime | None = None) -> DataFrame:
    """Landing rows as received, checked against the landing schema, plus audit columns."""
    return add_audit_columns(read_complete_landing(spark, landing_path), at)


def run_bronze(spark: SparkSession, landing_path: str, lake: Lake, at: _dt.datetime | None = None) -> None:
    """Landing to bronze.  Fails, leaving bronze as it was, if any file lacks a landing column."""
    write_table(bronze_rows(spark, landing_path, at), lake.uri(BRONZE, BRONZE_TABLE), lake.fmt)


def silver_rows(bronze: DataFrame, at: _dt.datetime | None = None, healthy: str = kpi.HEALTHY_LABEL) -> DataFrame:
    """Bronze to silver: quality rules, anomaly flag, processing time, productivity index."""
    kept = bronze.where(quality.keep_silver())
    flagged = kept.withColumn("is_anomalous", kpi.is_anomalous("failure_type", healthy))
    return add_processed_at(flagged, at).withColumn("productivity_index", kpi.productivity_index())


def run_silver(
    spark: SparkSession, lake: Lake, at: _dt.datetime | None = None, healthy: str = kpi.HEALTHY_LABEL
) -> int:
    """Bronze to silver; returns the number of silver rows written.

    The count is taken from the table just written, which Parquet answers
    from file footers, so bronze is not scanned a second time.  Rejected rows
    are dropped here; :func:`run_quarantine` keeps them.
    """
    bronze = read_table(spark, lake.uri(BRONZE, BRONZE_TABLE), lake.fmt)
    write_table(silver_rows(bronze, at, healthy), lake.uri(SILVER, SILVER_TABLE), lake.fmt)
    return read_table(spark, lake.uri(SILVER, SILVER_TABLE), lake.fmt).count()


def run_quarantine(spark: SparkSession, lake: Lake) -> None:
    """Write the bronze rows the silver rules reject, with the reason, next to silver."""
    bronze = read_table(spark, lake.uri(BRONZE, BRONZE_TABLE), lake.fmt)
    write_table(quarantine_rows(bronze), lake.uri(SILVER, QUARANTINE_TABLE), lake.fmt)


def run_gold(spark: SparkSession, lake: Lake, k: int = kpis.DEFAULT_TOP_K, silver_table: str = SILVER_TABLE) -> None:
    """Silver to both gold tables: the top ``k`` wells and the health summary.

    Each table is a column-pruned scan of silver: the ranking reads four
    columns, the summary three.
    """
    silver = read_table(spark, lake.uri(SILVER, silver_table), lake.fmt)
    write_table(kpis.top_wells(silver, k), lake.uri(GOLD, TOP_TABLE), lake.fmt)
    write_table(kpis.field_health_summary(silver), lake.uri(GOLD, HEALTH_TABLE), lake.fmt)


def gold_reports(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Reports over stored gold only: ranking, health summary as stored, exceptional wells."""
    top = read_table(spark, lake.uri(GOLD, TOP_TABLE), lake.fmt)
    health = read_table(spark, lake.uri(GOLD, HEALTH_TABLE), lake.fmt)
    return {
        "top_wells_report": kpis.top_wells_report(top),
        "field_health_summary": health,
        "exceptional_wells": kpis.exceptional_wells(top),
    }


def medallion_refresh(
    spark: SparkSession, landing_path: str, lake: Lake, at: _dt.datetime | None = None
) -> DataFrame:
    """Run bronze, silver and gold in order and return the stored health summary."""
    run_bronze(spark, landing_path, lake, at)
    run_silver(spark, lake, at)
    run_gold(spark, lake)
    return read_table(spark, lake.uri(GOLD, HEALTH_TABLE), lake.fmt)
