"""Streams cut into many micro-batches and restarted give the batch results."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petrolake.operators import telemetry as tel
from petrolake.plans import stream_queries
from petrolake.schemas import LANDING_COLUMNS, READING_COLUMNS
from petrolake.sources.tables import read_table
from petrolake.streaming import landing as landing_stream
from petrolake.streaming import telemetry as tstream
from petrolake.streaming.files import run_to_end
from tests import compare


def _split(table, order_col: str, parts: int, folder: str, first: int) -> list[str]:
    """Write ``table`` sorted by ``order_col`` as ``parts`` files; only the first ``first`` go to ``folder``."""
    table = table.sort_by(order_col)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:02d}.parquet"
        target = folder if i < first else folder + "-later"
        os.makedirs(target, exist_ok=True)
        pq.write_table(table.slice(i * size, size), f"{target}/{name}")
        names.append(name)
    return names


def _deliver_rest(folder: str) -> None:
    for name in sorted(os.listdir(folder + "-later")):
        os.link(f"{folder}-later/{name}", f"{folder}/{name}")


def test_landing_stream_restart_keeps_every_row_once(spark, odd, scratch):
    source = f"{scratch}/landing"
    table = pq.read_table(f"{odd}/well_landing.parquet")
    _split(table, "landed_at", 6, source, first=3)
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    run_to_end(landing_stream.start_landing_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    assert spark.read.parquet(bronze).count() < table.num_rows
    _deliver_rest(source)
    run_to_end(landing_stream.start_landing_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    run_to_end(landing_stream.start_landing_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    out = spark.read.parquet(bronze)
    got = compare.rows_of_spark(out.select(*LANDING_COLUMNS))
    want = compare.rows_of_spark(spark.read.parquet(f"{odd}/well_landing.parquet"))
    assert not compare.diff(got, want)
    files = {r[0].rsplit("/", 1)[1] for r in out.select("_source_file").distinct().collect()}
    assert files == {f"part-{i:02d}.parquet" for i in range(6)}
    per_batch = out.groupBy("_source_file").agg(F.countDistinct("_ingested_at").alias("n"))
    assert per_batch.where("n > 1").count() == 0


@pytest.fixture(scope="module")
def streamed_readings(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("telemetry"))
    source = f"{root}/readings"
    _split(pq.read_table(f"{odd}/well_readings.parquet"), "arrived_at", 5, source, first=2)
    bronze, ck = f"{root}/bronze", f"{root}/ck"
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    _deliver_rest(source)
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    return root, bronze


def _raw(spark, odd):
    return spark.read.parquet(f"{odd}/well_readings.parquet")


def test_readings_ingest_is_exact(spark, odd, streamed_readings):
    _, bronze = streamed_readings
    got = compare.rows_of_spark(tstream.read_bronze_readings(spark, bronze).select(*READING_COLUMNS))
    want = compare.rows_of_spark(tel.first_copies(_raw(spark, odd)))
    assert not compare.diff(got, want)


def test_replayed_batch_appends_nothing(spark, odd, streamed_readings):
    _, bronze = streamed_readings
    before = tstream.read_bronze_readings(spark, bronze).count()
    tstream.append_new_readings(spark, _raw(spark, odd), bronze)
    assert tstream.read_bronze_readings(spark, bronze).count() == before


def test_derived_streams_equal_batch_results(spark, odd, streamed_readings):
    root, bronze = streamed_readings
    raw = _raw(spark, odd)
    run_to_end(tstream.start_late_readings(spark, bronze, f"{root}/late", f"{root}/ck-late"))
    run_to_end(tstream.start_quarantine(spark, bronze, f"{root}/quar", f"{root}/ck-quar"))
    run_to_end(tstream.start_latest_state(spark, bronze, f"{root}/state", f"{root}/ck-state"))
    run_to_end(tstream.start_hourly_stats(spark, bronze, f"{root}/stats", f"{root}/ck-stats"))
    pairs = [
        (spark.read.parquet(f"{root}/late"), tel.late_readings(raw)),
        (spark.read.parquet(f"{root}/quar"), tel.quarantined_readings(raw)),
        (read_table(spark, f"{root}/state").select(*tel.STATE_COLUMNS), tel.latest_state(raw)),
        (tstream.read_hourly_stats(spark, f"{root}/stats"), tel.hourly_stats(raw)),
    ]
    for streamed, batch in pairs:
        problems = compare.diff(compare.rows_of_spark(streamed.select(*batch.columns)), compare.rows_of_spark(batch))
        assert not problems, problems


def test_incremental_state_updates(spark, odd, tmp_path_factory):
    """Latest state and hourly stats kept over several bronze batches."""
    root = str(tmp_path_factory.mktemp("incremental"))
    source = f"{root}/readings"
    table = pq.read_table(f"{odd}/well_readings.parquet")
    table = table.filter(pc.less(table["reading_id"], pc.min_max(table["reading_id"])["min"].as_py() + 8000))
    _split(table, "arrived_at", 4, source, first=4)
    bronze = f"{root}/bronze"
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, f"{root}/ck", max_files_per_trigger=1))
    assert len([p for p in os.listdir(bronze) if p.startswith("read_day=")]) > 0
    files = sum(len(fs) for _, _, fs in os.walk(bronze) if True)
    per_batch = max(1, files // 4)
    run_to_end(tstream.start_hourly_stats(spark, bronze, f"{root}/stats", f"{root}/ck-stats",
                                          max_files_per_trigger=per_batch))
    run_to_end(tstream.start_latest_state(spark, bronze, f"{root}/state", f"{root}/ck-state",
                                          max_files_per_trigger=per_batch))
    raw = spark.read.parquet(source)
    got = compare.rows_of_spark(tstream.read_hourly_stats(spark, f"{root}/stats"))
    assert not compare.diff(got, compare.rows_of_spark(tel.hourly_stats(raw)))
    got = compare.rows_of_spark(read_table(spark, f"{root}/state").select(*tel.STATE_COLUMNS))
    assert not compare.diff(got, compare.rows_of_spark(tel.latest_state(raw)))


def test_hourly_merge_replay_counts_once(spark, odd, scratch):
    counted = tel.first_copies(_raw(spark, odd)).where(~tel.is_late())
    first, second = counted.where(F.col("reading_id") % 2 == 0), counted.where(F.col("reading_id") % 2 == 1)
    path = f"{scratch}/stats"
    tstream.merge_hourly(spark, tstream.hourly_partials(first), path, 0)
    tstream.merge_hourly(spark, tstream.hourly_partials(second), path, 1)
    tstream.merge_hourly(spark, tstream.hourly_partials(second), path, 1)
    tstream.merge_hourly(spark, tstream.hourly_partials(first), path, 0)
    got = compare.rows_of_spark(tstream.read_hourly_stats(spark, path))
    assert not compare.diff(got, compare.rows_of_spark(tel.hourly_stats_of(counted)))


def test_latest_merge_is_idempotent_and_order_free(spark, odd, scratch):
    counted = tel.first_copies(_raw(spark, odd))
    first, second = counted.where(F.col("reading_id") % 3 == 0), counted.where(F.col("reading_id") % 3 != 0)
    path = f"{scratch}/state"
    for part in (second, first, second, first):
        tstream.merge_latest(spark, tel.latest_state_of(part), path)
    got = compare.rows_of_spark(read_table(spark, path).select(*tel.STATE_COLUMNS))
    assert not compare.diff(got, compare.rows_of_spark(tel.latest_state_of(counted)))


class _CrashOnce:
    """Runs the wrapped batch function, then fails the first call (a crash before the commit)."""

    def __init__(self, inner):
        self.inner, self.crashed = inner, False

    def __call__(self, *args):
        self.inner(*args)
        if not self.crashed:
            self.crashed = True
            raise RuntimeError("simulated crash after the write, before the batch commit")


def test_ingest_survives_a_crash_after_writing(spark, odd, scratch, monkeypatch):
    source = f"{scratch}/readings"
    _split(pq.read_table(f"{odd}/well_readings.parquet"), "arrived_at", 3, source, first=3)
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    crashing = _CrashOnce(tstream.append_new_readings)
    monkeypatch.setattr(tstream, "append_new_readings", crashing)
    with pytest.raises(Exception):
        run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    assert crashing.crashed
    monkeypatch.setattr(tstream, "append_new_readings", crashing.inner)
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    got = compare.rows_of_spark(tstream.read_bronze_readings(spark, bronze).select(*READING_COLUMNS))
    assert not compare.diff(got, compare.rows_of_spark(tel.first_copies(_raw(spark, odd))))


def test_hourly_stats_survive_a_crash_after_writing(spark, odd, streamed_readings, scratch, monkeypatch):
    _, bronze = streamed_readings
    stats, ck = f"{scratch}/stats", f"{scratch}/ck"
    crashing = _CrashOnce(tstream.merge_hourly)
    monkeypatch.setattr(tstream, "merge_hourly", crashing)
    files = sum(len(fs) for _, _, fs in os.walk(bronze))
    with pytest.raises(Exception):
        run_to_end(tstream.start_hourly_stats(spark, bronze, stats, ck, max_files_per_trigger=max(1, files // 3)))
    monkeypatch.setattr(tstream, "merge_hourly", crashing.inner)
    run_to_end(tstream.start_hourly_stats(spark, bronze, stats, ck, max_files_per_trigger=max(1, files // 3)))
    got = compare.rows_of_spark(tstream.read_hourly_stats(spark, stats))
    assert not compare.diff(got, compare.rows_of_spark(tel.hourly_stats(_raw(spark, odd))))


def test_ingest_handles_an_id_reused_on_another_day(spark, scratch):
    import datetime as dt

    from petrolake.schemas import READING_SCHEMA

    def ts(day, hour):
        return dt.datetime(2026, 1, day, hour, 0, tzinfo=dt.timezone.utc)

    # Made-up readings for the test: id 1 is sent on day 1, then the same id
    # arrives later carrying a reading from day 3 (a reused id, not a copy).
    # Id 2 is reused with the arrival time of its first reading.
    first = [(1, "w-a", ts(1, 1), ts(1, 2), "scada", 200.0, 80.0, 5.0),
             (2, "w-a", ts(1, 3), ts(1, 4), "scada", 201.0, 81.0, 5.0)]
    later = [(1, "w-b", ts(3, 1), ts(3, 2), "rtu-a", 150.0, 70.0, 4.0),
             (2, "a-0", ts(2, 1), ts(1, 4), "rtu-a", 149.0, 69.0, 3.0),
             (3, "w-b", ts(3, 5), ts(3, 6), "rtu-a", 151.0, 71.0, 4.0)]

    def write(rows, name):
        table = pa.Table.from_pandas(spark.createDataFrame(rows, READING_SCHEMA).toPandas(), preserve_index=False)
        pq.write_table(table, f"{scratch}/in/{name}", coerce_timestamps="us")

    os.makedirs(f"{scratch}/in")
    write(first, "a.parquet")
    source, ck, bronze = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/bronze"
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck))
    write(later, "b.parquet")
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck))
    stored = {r["reading_id"]: r["well_id"] for r in tstream.read_bronze_readings(spark, bronze).collect()}
    assert stored == {1: "w-a", 2: "w-a", 3: "w-b"}
    assert tstream.read_bronze_readings(spark, bronze).count() == 3


def test_ingest_in_batches_equals_first_copies(spark, odd, scratch):
    source = f"{scratch}/readings"
    _split(pq.read_table(f"{odd}/well_readings.parquet"), "arrived_at", 3, source, first=3)
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1))
    got = compare.rows_of_spark(tstream.read_bronze_readings(spark, bronze).select(*READING_COLUMNS))
    assert not compare.diff(got, compare.rows_of_spark(tel.first_copies(_raw(spark, odd))))


def test_ingest_by_day_equals_first_copies_where_no_id_is_reused(spark, sf001, scratch):
    source = f"{scratch}/readings"
    _split(pq.read_table(f"{sf001}/well_readings.parquet"), "arrived_at", 3, source, first=3)
    bronze, ck = f"{scratch}/bronze", f"{scratch}/ck"
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, ck, max_files_per_trigger=1, ids_repeat_day=True))
    got = compare.rows_of_spark(tstream.read_bronze_readings(spark, bronze).select(*READING_COLUMNS))
    assert not compare.diff(got, compare.rows_of_spark(tel.first_copies(_raw(spark, sf001))))


def test_landing_stream_writes_the_format_asked_for(spark, odd, scratch):
    os.makedirs(f"{scratch}/in")
    table = pq.read_table(f"{odd}/well_landing.parquet").slice(0, 100)
    pq.write_table(table, f"{scratch}/in/a.parquet", coerce_timestamps="us")
    run_to_end(landing_stream.start_landing_ingest(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ck", fmt="orc"))
    assert read_table(spark, f"{scratch}/bronze", "orc").count() == 100


def test_files_older_than_a_week_still_arrive(spark, odd, scratch):
    table = pq.read_table(f"{odd}/well_landing.parquet")
    os.makedirs(f"{scratch}/in")
    ck, bronze = f"{scratch}/ck", f"{scratch}/bronze"
    for name, part, age in (("new", table.slice(0, 100), 0), ("backfill", table.slice(100, 50), 10 * 86400)):
        pq.write_table(part, f"{scratch}/in/{name}.parquet", coerce_timestamps="us")
        then = time.time() - age
        os.utime(f"{scratch}/in/{name}.parquet", (then, then))
        run_to_end(landing_stream.start_landing_ingest(spark, f"{scratch}/in", bronze, ck))
    assert spark.read.parquet(bronze).count() == 150


def test_ingest_restarts_after_a_first_write_that_broke_off(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/well_readings.parquet").limit(50)
    os.makedirs(f"{scratch}/bronze/_temporary")
    tstream.append_new_readings(spark, readings, f"{scratch}/bronze")
    assert tstream.read_bronze_readings(spark, f"{scratch}/bronze").count() == readings.select("reading_id").distinct().count()


def test_hourly_stats_after_a_batch_without_in_time_readings(spark, odd, scratch):
    counted = tel.first_copies(spark.read.parquet(f"{odd}/well_readings.parquet"))
    tstream.merge_hourly(spark, tstream.hourly_partials(counted.limit(0)), f"{scratch}/stats", 0)
    assert tstream.read_hourly_stats(spark, f"{scratch}/stats").count() == 0
    tstream.merge_hourly(spark, tstream.hourly_partials(counted), f"{scratch}/stats", 1)
    assert tstream.read_hourly_stats(spark, f"{scratch}/stats").count() == tel.hourly_stats_of(counted).count()


@pytest.mark.parametrize("name", ["telemetry_hourly_stats", "telemetry_late_readings", "telemetry_latest_state", "telemetry_quarantine"])
def test_empty_readings_give_no_rows(spark, odd, scratch, name):
    table = pq.read_table(f"{odd}/well_readings.parquet").slice(0, 0)
    pq.write_table(table, f"{scratch}/well_readings.parquet", coerce_timestamps="us")
    assert getattr(stream_queries, name)(spark, scratch).count() == 0
