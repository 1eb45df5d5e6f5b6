"""Queries without reference SQL, checked by round trips and brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from petrolake.operators import kpis
from petrolake.schemas import LANDING_COLUMNS
from petrolake.sources import read_landing
from tests import compare
from tests.queries import query


def _silver(spark, folder):
    return kpis.to_silver(read_landing(spark, f"{folder}/well_landing.parquet"))


def test_silver_transform_stores_the_silver_rows(spark, odd):
    stored = query("silver_transform")(spark, odd)
    assert stored.columns == LANDING_COLUMNS + [
        "_ingested_at", "_source_file", "is_anomalous", "_processed_at", "productivity_index"]
    got = compare.rows_of_spark(stored.select(*LANDING_COLUMNS, "is_anomalous", "productivity_index"))
    want = compare.rows_of_spark(_silver(spark, odd).select(*LANDING_COLUMNS, "is_anomalous", "productivity_index"))
    assert not compare.diff(got, want)
    assert stored.select("_processed_at").distinct().count() == 1
    assert stored.select("_ingested_at").distinct().count() == 1


def test_processed_stamp_keeps_rows_and_adds_one_time(spark, odd):
    df = query("processed_stamp")(spark, odd)
    assert df.count() == read_landing(spark, f"{odd}/well_landing.parquet").count()
    assert df.columns[-3:] == ["_ingested_at", "_source_file", "_processed_at"]
    assert df.select("_processed_at").distinct().count() == 1


def test_audit_columns_name_the_source_file(spark, odd):
    df = query("audit_columns")(spark, odd)
    files = {r[0] for r in df.select("_source_file").distinct().collect()}
    assert len(files) == 1 and next(iter(files)).endswith("/well_landing.parquet")


def test_preview_rows_are_projections_of_distinct_silver_rows(spark, odd):
    preview = query("silver_preview")(spark, odd).collect()
    assert len(preview) == 10
    silver = _silver(spark, odd).select(
        "well_id", F.round("productivity_index", 2).alias("pi"), "failure_type", "reservoir_pressure")
    available = Counter(compare.rows_of_spark(silver))
    for row in compare.rows_of_spark(spark.createDataFrame(preview, silver.schema)):
        assert available[row] > 0
        available[row] -= 1


def test_sql_over_layer_runs_caller_sql(spark, odd):
    from petrolake.plans.explore import run_sql

    silver = _silver(spark, odd)
    out = run_sql(spark, "SELECT count(*) AS n FROM wells WHERE is_anomalous", wells=silver)
    assert out.first()["n"] == silver.where("is_anomalous").count()
