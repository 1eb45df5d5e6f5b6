"""The command line runs the jobs against a lake folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from petrolake.__main__ import main
from petrolake.plans import jobs
from petrolake.sources import Lake, read_table


def test_refresh_then_reports(spark, odd, scratch, capsys):
    lake = f"{scratch}/lake"
    main(["refresh", "--landing", f"{odd}/well_landing.parquet", "--lake", lake])
    main(["reports", "--lake", lake])
    out = capsys.readouterr().out
    assert "top_wells_report" in out and "exceptional_wells" in out
    top = read_table(spark, Lake(lake).uri("gold", jobs.TOP_TABLE))
    assert top.count() == 5


def test_telemetry_ingest_command(spark, odd, scratch):
    os.makedirs(f"{scratch}/in")
    pq.write_table(pq.read_table(f"{odd}/well_readings.parquet"), f"{scratch}/in/part-0.parquet")
    main(["telemetry", "--source", f"{scratch}/in", "--bronze", f"{scratch}/bronze", "--checkpoint", f"{scratch}/ck"])
    stored = spark.read.parquet(f"{scratch}/bronze")
    assert stored.count() == stored.select("reading_id").distinct().count() > 0
