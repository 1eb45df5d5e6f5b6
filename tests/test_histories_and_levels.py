"""Streams that keep histories and alarms in any cut into batches; pressure levels and quantiles against slow versions."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petrolake.operators import pressure
from petrolake.operators.downtime import run_survival
from petrolake.operators.faults import fault_combinations
from petrolake.operators.frontier import unbeaten
from petrolake.operators.telemetry import PRESSURE_COLUMNS, first_copies, pressure_valid
from petrolake.plans.reference_sql import reference_sql
from petrolake.schemas import READING_SCHEMA, WELL_SCHEMA
from petrolake.sources.tables import read_table
from petrolake.streaming import daily_figures, health_history, silences
from petrolake.streaming import telemetry as tstream
from petrolake.streaming.files import run_to_end
from tests import compare
from tests.test_streaming import _deliver_rest, _split


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_health_history_in_batches_with_restarts(spark, odd, scratch, fmt):
    source, root = f"{scratch}/landing", f"{scratch}/health"
    _split(pq.read_table(f"{odd}/well_landing.parquet"), "landed_at", 5, source, first=2)
    follow = lambda: run_to_end(health_history.start_health_history(spark, source, root, f"{scratch}/ck", max_files_per_trigger=1, fmt=fmt))
    follow()
    early = {r["day"]: r for r in read_table(spark, f"{root}/{health_history.HISTORY}", fmt).where("failure_type = 'NONE'").collect()}
    _deliver_rest(source)
    follow()
    follow()
    history = read_table(spark, f"{root}/{health_history.HISTORY}", fmt)
    assert not compare.diff(compare.rows_of_spark(history), compare.duckdb_rows(odd, reference_sql("field_health_history")))
    late = {r["day"]: r for r in history.where("failure_type = 'NONE'").collect()}
    assert all(late[day] == row for day, row in early.items() if day < max(early))  # earlier days never change


def test_health_history_counts_a_replayed_batch_once(spark, odd, scratch, monkeypatch):
    landing = spark.read.parquet(f"{odd}/well_landing.parquet")
    apply = lambda month, batch: health_history.apply_deliveries(spark, landing.where(F.month("landed_at").isin(month)), batch, scratch)
    apply([1, 2, 3], 0)
    replace, written = health_history.replace_table, []

    def stop_after_the_changes(df, uri, fmt):
        if written:
            raise RuntimeError("stopped")
        written.append(uri)
        replace(df, uri, fmt)

    monkeypatch.setattr(health_history, "replace_table", stop_after_the_changes)
    with pytest.raises(RuntimeError):
        apply([4, 5, 6], 1)
    monkeypatch.undo()
    apply([4, 5, 6], 1)
    apply([4, 5, 6], 1)
    got = compare.rows_of_spark(read_table(spark, f"{scratch}/{health_history.HISTORY}"))
    assert not compare.diff(got, compare.duckdb_rows(odd, reference_sql("field_health_history")))


def _reading(n, well, read_at, arrived_at, stroke=5.0):
    return n, well, read_at, arrived_at, "scada", 200.0, 80.0, stroke


def test_silence_is_raised_closed_and_corrected(spark, scratch):
    # Made-up readings: well a is silent from day 1; a late one shows that it was not.
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    batches = [
        [_reading(1, "a", at(1), at(1)), _reading(2, "b", at(1), at(1)), _reading(3, "b", at(8, 12), at(8, 12))],
        [_reading(4, "a", at(7, 20), at(8, 13))],
        [_reading(5, "b", at(16), at(16)), _reading(6, "a", at(2), at(16))],
        [_reading(7, "a", at(20), at(20))],
    ]
    alarms = []
    for batch in batches:
        rows = spark.createDataFrame(batch, READING_SCHEMA)
        for _ in range(2):  # a replay changes nothing
            silences.merge_spells(spark, rows, scratch)
            silences.refresh_alarms(spark, scratch, max(r[3] for r in batch))
        alarms.append({(r["well_id"], r["silent_since"].day, r["resumed_at"] and r["resumed_at"].day) for r in read_table(spark, f"{scratch}/alarms").collect()})
    assert alarms == [
        {("a", 1, None), ("b", 1, 8)},
        {("b", 1, 8)},
        {("b", 1, 8), ("b", 8, 16), ("a", 7, None)},
        {("b", 1, 8), ("b", 8, 16), ("a", 7, 20)},
    ]


def test_streams_over_bronze_in_batches(spark, odd, scratch):
    source, bronze = f"{scratch}/readings", f"{scratch}/bronze"
    _split(pq.read_table(f"{odd}/well_readings.parquet"), "arrived_at", 3, source, first=3)
    run_to_end(tstream.start_readings_ingest(spark, source, bronze, f"{scratch}/ck", max_files_per_trigger=1, fmt="orc"))
    for _ in range(2):
        run_to_end(silences.start_silence_alarms(spark, bronze, f"{scratch}/silence", f"{scratch}/ck1", max_files_per_trigger=120, fmt="orc"))
        run_to_end(daily_figures.start_silver_readings(spark, bronze, f"{scratch}/silver", f"{scratch}/ck2", max_files_per_trigger=120, fmt="orc"))
        run_to_end(daily_figures.start_daily_figures(spark, f"{scratch}/silver", f"{scratch}/gold", f"{scratch}/ck3", max_files_per_trigger=120, fmt="orc"))
    silences.refresh_alarms(spark, f"{scratch}/silence", spark.read.parquet(f"{odd}/well_readings.parquet").agg(F.max("arrived_at")).first()[0], fmt="orc")
    for path, name in ((f"{scratch}/silence/alarms", "telemetry_silence_alarms"), (f"{scratch}/gold", "telemetry_medallion")):
        assert not compare.diff(compare.rows_of_spark(read_table(spark, path, "orc")), compare.duckdb_rows(odd, reference_sql(name)))


def test_daily_figures_read_only_the_day_of_new_readings(spark, odd, scratch, monkeypatch):
    silver, batches = f"{scratch}/silver", []
    readings = spark.read.parquet(f"{odd}/well_readings.parquet").withColumn(tstream.READ_DAY, F.to_date("read_at"))
    readings.write.partitionBy(tstream.READ_DAY).parquet(silver)
    monkeypatch.setattr(daily_figures, "refresh_days", lambda spark, days, *_: batches.append((days.columns, days.distinct().count())))
    run_to_end(daily_figures.start_daily_figures(spark, silver, f"{scratch}/gold", f"{scratch}/ck"))
    assert batches == [([tstream.READ_DAY], readings.select(tstream.READ_DAY).distinct().count())]


def test_first_daily_figures_are_built_without_a_list_of_days(spark, scratch):
    # Made-up readings; the second day has none with a measure, and one reading has no day and counts nowhere.
    day = lambda n: dt.date(2026, 1, n)
    rows = [(1, "a", 2.0, day(1)), (2, "b", 4.0, day(1)), (3, None, None, day(2)), (4, "a", 5.0, None)]
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"

    def store(rows):
        readings = spark.createDataFrame(rows, f"reading_id long, well_id string, pressure_bar double, {tstream.READ_DAY} date")
        readings.write.mode("append").partitionBy(tstream.READ_DAY).parquet(silver)
        return readings

    def figures():
        return {r["day"]: (r["readings"], r["wells"], r["avg_pressure_bar"]) for r in read_table(spark, gold).collect()}

    store(rows)
    unreadable = spark.range(1).select(F.raise_error(F.lit("the days were read")).cast("date").alias(tstream.READ_DAY))
    daily_figures.refresh_days(spark, unreadable, silver, gold)
    first = {day(1): (2, 2, 3.0), day(2): (1, 0, None)}
    assert figures() == first
    daily_figures.refresh_days(spark, store([(5, "a", 9.0, day(1))]), silver, gold)
    assert figures() == {**first, day(1): (3, 2, 5.0)}


def test_quantiles_of_any_period_are_within_one_percent(spark, odd):
    readings = spark.read.parquet(f"{odd}/well_readings.parquet")
    summaries = pressure.pressure_summaries(readings)
    first, last = dt.date(2026, 1, 20), dt.date(2026, 3, 5)
    found = {r["well_id"]: r for r in pressure.pressure_quantiles(summaries, F.when(F.col("day").between(first, last), "these days")).collect()}
    counted = first_copies(readings.select(*PRESSURE_COLUMNS)).where(pressure_valid() & F.to_date("read_at").between(first, last)).toPandas()
    assert set(found) == set(counted["well_id"])
    for well, values in counted.groupby("well_id")["pressure_bar"]:
        row, values = found[well], np.sort(values.to_numpy())
        assert row["n"] == len(values)
        for name, share in pressure.QUANTILES.items():
            assert row[name] in values
            low, high = np.searchsorted(values, row[name]), np.searchsorted(values, row[name], "right")
            slack = max(1, 0.01 * len(values))
            assert low - slack <= share * len(values) <= high + slack


def test_levels_cost_least():
    pick = np.random.default_rng(4)
    for n in (5, 6, 9, 12, 13):
        for shift in (0, 3, 12):
            values = pick.normal(100, 1, n) + shift * (np.arange(n) >= n // 2)
            price = 5 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)

            def cost(starts):
                return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(values, starts[1:]))

            cuts = [(0, *rest) for k in range(n // 3) for rest in combinations(range(3, n - 2), k) if min(np.diff([0, *rest, n])) >= 3]
            assert cost(pressure.level_starts(values)) == pytest.approx(min(map(cost, cuts or [(0,)])))
    assert pressure.level_starts(np.full(20, 7.0)) == [0]


def test_planted_shift_is_found_on_its_day(spark):
    # Made-up readings: one well moves to a new level on 21 January, the other stays.
    start, pick = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc), np.random.default_rng(1)
    rows = [
        (n * 2 + w, well, at := start + dt.timedelta(days=n), at, "scada", float(200 + pick.normal() + 25 * w * (n >= 20)), 80.0, 5.0)
        for n in range(40) for w, well in enumerate(("steady", "moved"))
    ]
    found = pressure.pressure_changes(spark.createDataFrame(rows, READING_SCHEMA)).collect()
    assert [(r["well_id"], r["day"]) for r in found] == [("moved", dt.date(2026, 1, 21))]
    assert found[0]["level_after"] - found[0]["level_before"] == pytest.approx(25, abs=2)


def test_levels_of_many_wells_are_searched_together(spark, monkeypatch, capsys):
    # Made-up daily means of wells with 1 to 30 days, in pieces that end within a series.
    monkeypatch.setattr(pressure, "DAYS_AT_ONCE", 40)
    pick, start = np.random.default_rng(7), dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    series = {f"w{n:02}": pick.normal(100, 1, n) + 20 * (np.arange(n) >= n // 2) for n in [*range(1, 31), 30, 30]}
    days = [(well, start + dt.timedelta(days=day), float(value)) for well, values in series.items() for day, value in enumerate(values)]
    found = pressure.pressure_changes(spark.createDataFrame([_reading(n, well, at, at)[:5] + (value, 80.0, 5.0) for n, (well, at, value) in enumerate(days)], READING_SCHEMA))
    expected = {}
    for well, values in series.items():
        starts = pressure.level_starts(values)
        means = [part.mean() for part in np.split(values, starts[1:])]
        expected |= {(well, start.date() + dt.timedelta(days=at)): (before, after) for at, before, after in zip(starts[1:], means, means[1:])}
    assert len(expected) > 20
    assert {(r["well_id"], r["day"]): (pytest.approx(r["level_before"]), pytest.approx(r["level_after"])) for r in found.collect()} == expected
    found.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out


def test_unfinished_runs_count_while_they_last(spark):
    # Made-up readings: runs of 2 and 5 days that stop, and one of 3 days that still runs.
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    rows = [("a", 1, 5), ("a", 3, 0), ("b", 1, 5), ("b", 6, 0), ("c", 1, 5), ("c", 4, 5)]
    readings = spark.createDataFrame([_reading(n, well, at(day), at(day), float(stroke)) for n, (well, day, stroke) in enumerate(rows)], READING_SCHEMA)
    assert [tuple(r) for r in run_survival(readings).orderBy("run_days").collect()] == [(2, 3, 1, pytest.approx(2 / 3)), (5, 1, 1, 0.0)]


def test_combined_faults_and_their_lift(spark):
    # Made-up wells: depth and pressure are missing together in a quarter of the rows.
    sound = {"porosity": 0.1, "reservoir_pressure": 300.0} | {f.name: "x" if f.dataType.simpleString() == "string" else 1 for f in WELL_SCHEMA if f.name not in ("porosity", "reservoir_pressure")}
    sound = {name: float(value) if WELL_SCHEMA[name].dataType.simpleString() == "double" else value for name, value in sound.items()}
    rows = [sound | {"tvd_depth": None, "reservoir_pressure": -1.0} if n % 4 == 0 else sound for n in range(40)]
    landing = spark.createDataFrame([tuple(row[name] for name in WELL_SCHEMA.names) for row in rows], WELL_SCHEMA)
    assert [tuple(r) for r in fault_combinations(landing).collect()] == [("tvd_depth,reservoir_pressure", 10, 4.0)]
    assert fault_combinations(landing.limit(0)).count() == 0


def test_unbeaten_designs_equal_all_comparisons():
    pick = np.random.default_rng(2)
    for top in (3, 6, 40):
        rate, proppant, fluid = pick.integers(1, top, (3, 300)).astype(float)
        beats = (rate[:, None] >= rate) & (proppant[:, None] <= proppant) & (fluid[:, None] <= fluid)
        beats &= (rate[:, None] > rate) | (proppant[:, None] < proppant) | (fluid[:, None] < fluid)
        assert (unbeaten(rate, proppant, fluid) == ~beats.any(axis=0)).all()
