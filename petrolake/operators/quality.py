"""Bronze audit columns, silver quality rules and their reports.

All of these are narrow transformations (no shuffle) except the per-file
quality report, which aggregates with partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.functions import kpi, quality
from petrolake.schemas import INGESTED_AT, PROCESSED_AT, SOURCE_FILE


def _stamp(at: _dt.datetime | None) -> Column:
    # current_timestamp() is folded to one value per query by the optimizer,
    # so every row of a run carries the same time.
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def source_file_column() -> Column:
    """Path of the file a row was read from (file scans only)."""
    return F.col("_metadata.file_path")


def add_audit_columns(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``_ingested_at`` and ``_source_file``; keeps every row.

    Apply it directly to a file scan, before any shuffle, so the file path
    is still known.
    """
    return df.select("*", _stamp(at).alias(INGESTED_AT), source_file_column().alias(SOURCE_FILE))


def add_processed_at(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``_processed_at``; bronze audit columns pass through."""
    return df.withColumn(PROCESSED_AT, _stamp(at))


def filter_porosity(
    df: DataFrame, low: float = quality.POROSITY_LOW, high: float = quality.POROSITY_HIGH
) -> DataFrame:
    """Keep rows with ``low <= porosity <= high``; NULL and NaN are dropped."""
    return df.where(quality.keep_porosity("porosity", low, high))


def filter_pressure(df: DataFrame, above: float = quality.PRESSURE_ABOVE) -> DataFrame:
    """Keep rows with ``reservoir_pressure > above``; NULL and NaN are dropped."""
    return df.where(quality.keep_pressure("reservoir_pressure", above))


def clean_to_silver_rows(df: DataFrame) -> DataFrame:
    """Rows passing both silver rules, columns unchanged."""
    return df.where(quality.keep_silver())


def flag_anomalous(
    df: DataFrame, healthy: str = kpi.HEALTHY_LABEL, name: str = "is_anomalous"
) -> DataFrame:
    """Append a never-NULL flag: the failure label differs from ``healthy``."""
    return df.withColumn(name, kpi.is_anomalous("failure_type", healthy))


def flag_anomalous_both(df: DataFrame) -> DataFrame:
    """``is_anomalous`` against label NONE and ``is_anomalous_reference`` against label None.

    The second reproduces flags of tables that spelled the healthy label None.
    """
    return df.select(
        "*",
        kpi.is_anomalous("failure_type", kpi.HEALTHY_LABEL).alias("is_anomalous"),
        kpi.is_anomalous("failure_type", kpi.LEGACY_HEALTHY_LABEL).alias("is_anomalous_reference"),
    )


def silver_row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: rows passing both silver rules (0 on empty input)."""
    return df.agg(F.count_if(quality.silver_ok()).cast("long").alias("row_count"))


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Rows failing a silver rule, with ``reject_reason`` naming the rules.

    Together with :func:`clean_to_silver_rows` it partitions the input.
    """
    return df.where(~quality.silver_ok()).withColumn("reject_reason", quality.reject_reason())


def landing_quality_report(df: DataFrame) -> DataFrame:
    """Per landing file: rows, NULL ids, rejects per rule, kept rows, repeats.

    Repeats are rows minus distinct rows of the file, with NULL equal to NULL
    and NaN equal to NaN (Spark's grouping semantics).  Two aggregations:
    the first groups identical rows (spread evenly by a hash of all columns),
    the second folds them per file with partial aggregation, so one huge file
    does not land whole in one task.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    return distinct_rows.groupBy("landing_file").agg(
        F.sum(copies).cast("long").alias("rows"),
        F.sum(F.when(F.col("well_id").isNull(), copies).otherwise(0)).cast("long").alias("null_well_ids"),
        F.sum(F.when(~quality.porosity_ok(), copies).otherwise(0)).cast("long").alias("porosity_rejects"),
        F.sum(F.when(~quality.pressure_ok(), copies).otherwise(0)).cast("long").alias("pressure_rejects"),
        F.sum(F.when(quality.silver_ok(), copies).otherwise(0)).cast("long").alias("kept_rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


__all__ = [
    "add_audit_columns",
    "add_processed_at",
    "clean_to_silver_rows",
    "filter_porosity",
    "filter_pressure",
    "flag_anomalous",
    "flag_anomalous_both",
    "landing_quality_report",
    "quarantine_rows",
    "silver_row_count",
    "source_file_column",
]
