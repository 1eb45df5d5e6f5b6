"""Keyed merge of landing deliveries into a current silver table.

The current table holds one row per well: its latest valid delivery.  A
merge unions the stored rows with the delivery's valid rows and keeps, per
well, the row with the greatest ``(landed_at, values...)`` tuple.  Because "latest wins" is a maximum, merging deliveries one by one in
``landed_at`` order, all at once, or the same delivery twice gives the same
table.  The maximum is aggregated partially on the map side, so a well
re-delivered many times is folded before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.functions import kpi, quality
from petrolake.operators.dedup import latest_per_key
from petrolake.schemas import LANDING_COLUMNS
from petrolake.sources.tables import read_table, replace_table, table_exists

CURRENT_COLUMNS = LANDING_COLUMNS + ["is_anomalous", "productivity_index"]
_ORDER = ["landed_at"] + [c for c in CURRENT_COLUMNS if c not in ("landed_at", "well_id")]


def valid_delivery_rows(deliveries: DataFrame, healthy: str = kpi.HEALTHY_LABEL) -> DataFrame:
    """Delivery rows that may enter silver: both rules pass and the well id is known."""
    valid = deliveries.where(quality.keep_silver() & F.col("well_id").isNotNull())
    return valid.select(
        *LANDING_COLUMNS,
        kpi.is_anomalous("failure_type", healthy).alias("is_anomalous"),
        kpi.productivity_index().alias("productivity_index"),
    )


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Stored rows merged with update rows: the latest row per well wins."""
    both = updates if current is None else current.select(*CURRENT_COLUMNS).unionByName(updates)
    return latest_per_key(both, "well_id", _ORDER)


def upsert_silver(
    spark: SparkSession,
    deliveries: DataFrame,
    silver_uri: str,
    fmt: str = "parquet",
    healthy: str = kpi.HEALTHY_LABEL,
) -> None:
    """Merge deliveries into the current silver table at ``silver_uri`` by ``well_id``.

    The stored rows stay in place until the merged ones are written.
    """
    current = read_table(spark, silver_uri, fmt) if table_exists(spark, silver_uri) else None
    merged = merge_current(current, valid_delivery_rows(deliveries, healthy))
    replace_table(merged, silver_uri, fmt)
