"""Layer tables and jobs: round trips, overwrite safety, schema checks, reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from petrolake.operators import kpis
from petrolake.plans import jobs
from petrolake.plans.explore import run_sql
from petrolake.plans.upsert import upsert_silver
from petrolake.schemas import LANDING_COLUMNS, SchemaMismatch
from petrolake.sources import Lake, UnsafeOverwrite, read_landing, read_table, write_landing, write_table
from petrolake.sources.tables import replace_table
from tests import compare

AT = dt.datetime(2026, 7, 1, 12, 0, 0)


def _landing(spark, folder):
    return read_landing(spark, f"{folder}/well_landing.parquet")


def test_overwrite_replaces_content(spark, odd, scratch):
    rows = _landing(spark, odd)
    write_table(rows.limit(10), f"{scratch}/t")
    write_table(rows, f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == rows.count()


def test_overwrite_of_own_input_is_refused(spark, odd, scratch):
    write_table(_landing(spark, odd), f"{scratch}/t")
    stored = read_table(spark, f"{scratch}/t")
    before = stored.count()
    with pytest.raises(UnsafeOverwrite):
        write_table(stored.where(F.col("porosity") > 0), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == before


def test_missing_location_and_unknown_format_raise(spark, scratch):
    with pytest.raises(Exception):
        read_table(spark, f"{scratch}/nothing-here").count()
    write_table(spark.range(3), f"{scratch}/t")
    with pytest.raises(Exception):
        read_table(spark, f"{scratch}/t", "no-such-format").count()


def test_export_stores_nan_as_null(spark, odd, scratch):
    rows = _landing(spark, odd)
    write_landing(rows, f"{scratch}/exp")
    back = spark.read.parquet(f"{scratch}/exp")
    assert back.columns == rows.columns
    assert back.where(F.isnan("porosity") | F.isnan("reservoir_pressure")).count() == 0
    assert rows.where(F.isnan("porosity")).count() > 0
    assert back.where(F.col("porosity").isNull()).count() == rows.where(
        F.col("porosity").isNull() | F.isnan("porosity")).count()


def test_bronze_refuses_landing_without_required_column(spark, odd, scratch):
    _landing(spark, odd).drop("stage_count").write.parquet(f"{scratch}/bad")
    lake = Lake(f"{scratch}/lake")
    with pytest.raises(SchemaMismatch):
        jobs.run_bronze(spark, f"{scratch}/bad", lake)
    with pytest.raises(Exception):
        read_table(spark, lake.uri("bronze", jobs.BRONZE_TABLE)).count()


def test_bronze_keeps_every_row_and_names_the_file(spark, odd, scratch):
    lake = Lake(f"{scratch}/lake")
    jobs.run_bronze(spark, f"{odd}/well_landing.parquet", lake, at=AT)
    bronze = read_table(spark, lake.uri("bronze", jobs.BRONZE_TABLE))
    assert bronze.count() == _landing(spark, odd).count()
    assert bronze.columns == LANDING_COLUMNS + ["_ingested_at", "_source_file"]
    files = {r[0] for r in bronze.select("_source_file").distinct().collect()}
    assert len(files) == 1 and next(iter(files)).endswith("well_landing.parquet")
    assert {r[0] for r in bronze.select("_ingested_at").distinct().collect()} == {AT}


def test_current_time_is_one_value_per_run(spark, odd, scratch):
    lake = Lake(f"{scratch}/lake")
    jobs.run_bronze(spark, f"{odd}/well_landing.parquet", lake)
    bronze = read_table(spark, lake.uri("bronze", jobs.BRONZE_TABLE))
    assert bronze.select("_ingested_at").distinct().count() == 1


def test_silver_count_equals_rows_and_rerun_is_stable(spark, odd, scratch):
    lake = Lake(f"{scratch}/lake")
    first = jobs.medallion_refresh(spark, f"{odd}/well_landing.parquet", lake, at=AT)
    first_rows = compare.rows_of_spark(first)
    n = jobs.run_silver(spark, lake, at=AT)
    assert n == read_table(spark, lake.uri("silver", jobs.SILVER_TABLE)).count()
    second = jobs.medallion_refresh(spark, f"{odd}/well_landing.parquet", lake, at=AT)
    assert not compare.diff(compare.rows_of_spark(second), first_rows)
    assert read_table(spark, lake.uri("bronze", jobs.BRONZE_TABLE)).count() == _landing(spark, odd).count()


def test_gold_reports_read_stored_gold(spark, odd, scratch):
    lake = Lake(f"{scratch}/lake")
    jobs.medallion_refresh(spark, f"{odd}/well_landing.parquet", lake, at=AT)
    reports = jobs.gold_reports(spark, lake)
    top = read_table(spark, lake.uri("gold", jobs.TOP_TABLE))
    assert reports["top_wells_report"].count() == top.count() <= 5
    ids = {r["well_id"] for r in reports["exceptional_wells"].collect()}
    assert ids <= {r["well_id"] for r in top.collect()}
    assert all(r["productivity_index"] > 100 for r in reports["exceptional_wells"].collect())


def test_upsert_order_and_replays_do_not_matter(spark, odd, scratch):
    landing = _landing(spark, odd)
    cut = landing.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early, late = landing.where(F.col("landed_at") <= cut), landing.where(F.col("landed_at") > cut)
    upsert_silver(spark, early, f"{scratch}/seq")
    upsert_silver(spark, late, f"{scratch}/seq")
    upsert_silver(spark, early, f"{scratch}/seq")
    upsert_silver(spark, landing, f"{scratch}/once")
    seq = compare.rows_of_spark(read_table(spark, f"{scratch}/seq"))
    once = compare.rows_of_spark(read_table(spark, f"{scratch}/once"))
    assert not compare.diff(seq, once)
    ids = [r[0] for r in seq]
    assert len(ids) == len(set(ids)) and None not in ids


def test_silver_and_quarantine_partition_landing(spark, odd):
    from petrolake.operators import quality

    landing = _landing(spark, odd)
    assert kpis.to_silver(landing).count() + quality.quarantine_rows(landing).count() == landing.count()


def test_failed_replacement_keeps_the_old_rows(spark, scratch):
    write_table(spark.range(5), f"{scratch}/t")
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_table(failing, f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 5
    write_table(spark.range(3), f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 3


def test_merges_keep_all_rows_without_success_marks(spark, odd, scratch):
    landing = read_landing(spark, f"{odd}/well_landing.parquet")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        uri = f"{scratch}/silver/current"
        for month in (1, 2, 3, 4, 5, 6):
            upsert_silver(spark, landing.where(F.month("landed_at") == month), uri)
        counter = f"{scratch}/counter"
        for n in (1, 2, 3):
            replace_table(spark.range(n), counter)
    finally:
        hadoop.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    whole = f"{scratch}/whole"
    upsert_silver(spark, landing, whole)
    assert spark.read.parquet(uri).count() == read_table(spark, whole).count() > 0
    assert spark.read.parquet(counter).count() == 3  # plain files at the location itself


def test_replacement_that_stopped_half_way(spark, scratch):
    uri = f"{scratch}/table"
    replace_table(spark.range(1), uri)
    os.rename(uri, f"{scratch}/_table.before")  # between the two renames
    assert read_table(spark, uri).count() == 1
    replace_table(spark.range(2), uri)
    os.rename(f"{scratch}/_table.spare", f"{scratch}/_table.before")  # before the last one
    replace_table(read_table(spark, uri).union(spark.range(1)), uri)
    assert read_table(spark, uri).count() == 3


def test_own_input_is_recognised_in_every_spelling(spark, scratch):
    uri = f"{scratch}/with blank/t"
    write_table(spark.range(5), uri)
    relative = os.path.relpath(uri)
    for spelling in (uri, f"file:{uri}", f"file://{uri}", relative, f"{uri}/"):
        with pytest.raises(UnsafeOverwrite):
            write_table(read_table(spark, relative), spelling)
    assert read_table(spark, uri).count() == 5


def test_older_delivery_does_not_replace_a_newer_row(spark, odd, scratch):
    row = _landing(spark, odd).where("well_id IS NOT NULL AND porosity BETWEEN 0.1 AND 0.4 AND reservoir_pressure > 1").limit(1)
    row = spark.createDataFrame(row.collect(), row.schema)
    newer = row.withColumns({"landed_at": F.expr("landed_at + INTERVAL 1 DAY"), "well_name": F.lit("newer")})
    for delivery in (row, newer, row):
        upsert_silver(spark, delivery, f"{scratch}/silver")
    assert [r["well_name"] for r in read_table(spark, f"{scratch}/silver").collect()] == ["newer"]


def test_extra_columns_of_any_landing_file_arrive(spark, odd, scratch):
    rows = _landing(spark, odd).limit(5)
    rows.write.parquet(f"{scratch}/in")
    rows.withColumn("extra", F.lit(1)).write.mode("append").parquet(f"{scratch}/in")
    assert read_landing(spark, f"{scratch}/in").where("extra = 1").count() == 5


def test_bronze_refuses_one_file_without_a_required_column(spark, odd, scratch):
    lake, rows = Lake(f"{scratch}/lake"), _landing(spark, odd)
    jobs.run_bronze(spark, f"{odd}/well_landing.parquet", lake)
    for column in ("failure_type", "stage_count", "porosity"):
        rows.write.parquet(f"{scratch}/{column}")
        rows.limit(5).drop(column).write.mode("append").parquet(f"{scratch}/{column}")
        with pytest.raises(Exception, match=f"lacks the column {column}"):
            jobs.run_bronze(spark, f"{scratch}/{column}", lake)
    assert read_table(spark, lake.uri("bronze", jobs.BRONZE_TABLE)).count() == rows.count()


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(7).createOrReplaceTempView("silver")
    assert run_sql(spark, "WITH x AS (SELECT * FROM silver) SELECT count(*) AS n FROM x", silver=spark.range(2)).first()["n"] == 2
    assert spark.table("silver").count() == 7
    spark.catalog.dropTempView("silver")
