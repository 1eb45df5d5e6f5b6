"""Well matching, design analogues, deferred oil and withdrawn deliveries on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from petrolake.operators import analogues, identity
from petrolake.operators.deferral import deferred_production
from petrolake.operators.identity import well_identity
from petrolake.plans import jobs
from petrolake.plans.reference_sql import reference_sql
from petrolake.plans.tables import landing_path, load_designs
from petrolake.plans.upsert import upsert_silver
from petrolake.plans.withdrawal import withdraw_deliveries
from petrolake.schemas import LANDING_COLUMNS, READING_SCHEMA
from petrolake.sources.landing import read_landing
from petrolake.sources.tables import BRONZE, GOLD, SILVER, Lake, read_table
from tests import compare

PLACES = "well_id string, well_name string, tvd_depth double, lateral_length double"


def _identity(spark, rows):
    return {r["well_id"]: (r["physical_well_id"], r["ids"]) for r in well_identity(spark.createDataFrame(rows, PLACES)).collect()}


def test_well_identity_follows_names_depths_and_chains(spark):
    found = _identity(
        spark,
        [  # names made up for the test
            ("b", "ÑANDÚ-7", 100.0, 50.0),
            ("a", "nandu 77", 100.7, 49.4),  # one character more, across two squares
            ("c", "NANDU-78", 101.4, 48.7),  # matches a only
            ("d", "NANDU-7", 100.75, 50.0),  # 0.75 m from b, but near a
            ("e", "NANDU-7", 103.0, 50.0),
            ("f", "--", 100.0, 50.0),
            ("g", None, 100.0, 50.0),
            ("h", "Q", float("nan"), 50.0),
            ("i", "X", 9.0, 9.0),
            ("j", "Y", 9.0, 9.0),  # a single character replaced
        ],
    )
    assert found == {**{w: ("a", 4) for w in "abcd"}, "e": ("e", 1), "i": ("i", 2), "j": ("i", 2)}


def test_well_identity_equals_all_pairs_in_a_crowded_place(spark):
    rng = random.Random(5)
    rows = [(f"w{i:03}", rng.choice(["MESA1", "MESA2", "MESO12"]), rng.uniform(0, 14), rng.uniform(0, 14)) for i in range(420)]
    near = {("MESA1", "MESA2"), ("MESA2", "MESA1")}
    root = {r[0]: r[0] for r in rows}

    def find(w):
        while root[w] != w:
            w = root[w]
        return w

    for a in rows:
        for b in rows:
            if (a[1] == b[1] or (a[1], b[1]) in near) and abs(a[2] - b[2]) < 0.75 and abs(a[3] - b[3]) < 0.75:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    found = _identity(spark, rows + rows[:50])
    assert {w: f[0] for w, f in found.items()} == {r[0]: find(r[0]) for r in rows}
    assert len(set(f[0] for f in found.values())) > 20


def test_names_meet_by_their_forms_without_a_broadcast(spark, capsys):
    place = "name string, column long, row long, well string, rim array<struct<tvd_depth: double, lateral_length: double>>, place long"
    # Names made up for the test; the squares lie on both sides of a border between blocks.
    places = spark.createDataFrame([("MESA1", 7, 8, "a", [(5.9, 6.0)], 1), ("MESA2", 8, 7, "b", [(6.0, 5.9)], 2), ("LOMA1", 8, 7, "c", [(6.0, 5.9)], 3)], place)
    links = identity._neighbours(places)
    assert [sorted(link) for link in links.collect()] == [["a", "b"]]
    links.explain()
    assert "SortMergeJoin [form#" in capsys.readouterr().out


def test_analogues_through_many_leaves_are_exact_and_never_broadcast(spark, odd, monkeypatch, capsys):
    monkeypatch.setattr(analogues, "EVERY", 2)
    monkeypatch.setattr(analogues, "LEAF", 12)
    monkeypatch.setattr(analogues, "CROWD", 5)
    found = analogues.analogue_wells(load_designs(spark, odd), read_landing(spark, landing_path(odd)))
    assert not compare.diff(compare.rows_of_spark(found), compare.duckdb_rows(odd, reference_sql("analogue_wells")))
    found.explain()
    assert "SortMergeJoin [leaf#" in capsys.readouterr().out


def test_analogues_are_exact_when_the_sample_is_small(spark, odd, monkeypatch):
    monkeypatch.setattr(analogues, "SAMPLE", 40)
    found = analogues.analogue_wells(load_designs(spark, odd), read_landing(spark, landing_path(odd)))
    assert not compare.diff(compare.rows_of_spark(found), compare.duckdb_rows(odd, reference_sql("analogue_wells")))


def test_analogues_without_wells_are_none(spark, odd):
    landing = read_landing(spark, landing_path(odd))
    assert analogues.analogue_wells(load_designs(spark, odd), landing.limit(0)).count() == 0


def test_deferred_oil_is_split_between_months(spark, odd):
    at = lambda month, day, hour=0: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)
    strokes = [(at(1, 31), 0.0), (at(1, 31, 12), 0.0), (at(2, 2), 5.0), (at(2, 3), 0.0), (at(2, 3, 6), 0.0)]
    readings = spark.createDataFrame([(i, "w", t, t, "s", 1.0, 1.0, rate) for i, (t, rate) in enumerate(strokes)], READING_SCHEMA)
    valid = {"porosity": 0.2, "reservoir_pressure": 100.0, "well_id": "w"}
    landing = read_landing(spark, landing_path(odd)).limit(1).withColumns({k: F.lit(v) for k, v in valid.items()})
    landed = landing.withColumns({"landed_at": F.lit(at(2, 28)), "initial_production_day1": F.lit(40.0)})
    rows = {r["month"].month: tuple(r)[2:] for r in deferred_production(readings, landed).collect()}
    assert rows == {1: (86_400, None, None), 2: (108_000, 40.0, 50.0)}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_withdrawn_deliveries_leave_no_trace(spark, odd, scratch, fmt):
    landing = read_landing(spark, landing_path(odd))
    bad = landing.where(F.month("landed_at").isin(3, 5))
    lake, clean = Lake(f"{scratch}/lake", fmt), Lake(f"{scratch}/clean", fmt)

    def build(target, rows):
        rows.write.parquet(f"{target.root}/landing")
        jobs.run_bronze(spark, f"{target.root}/landing", target)
        upsert_silver(spark, rows, target.uri(SILVER, jobs.CURRENT_TABLE), fmt)
        jobs.run_gold(spark, target, silver_table=jobs.CURRENT_TABLE)

    def content(target):
        tables = (BRONZE, jobs.BRONZE_TABLE), (SILVER, jobs.CURRENT_TABLE), (GOLD, jobs.TOP_TABLE), (GOLD, jobs.HEALTH_TABLE)
        layers = [read_table(spark, target.uri(*table), fmt) for table in tables]
        return [compare.rows_of_spark(t.select(*LANDING_COLUMNS) if i == 0 else t) for i, t in enumerate(layers)]

    build(lake, landing)
    build(clean, landing.join(bad.select("landing_file").distinct(), "landing_file", "left_anti").select(*LANDING_COLUMNS))
    for _ in range(2):
        withdraw_deliveries(spark, lake, bad)
        assert [compare.diff(a, b) for a, b in zip(content(lake), content(clean))] == [[]] * 4
