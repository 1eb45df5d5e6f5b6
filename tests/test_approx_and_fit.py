"""Approximate quantiles and distinct counts against brute force; the least-squares fit."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.functions.timeparts import utc_day
from petrolake.operators import kpis
from petrolake.operators import telemetry as tel
from petrolake.operators.fit import permeability_fit
from petrolake.sources import read_landing


def _rank_ok(values: list[float], got: float, q: float, tol: float) -> bool:
    """``got`` is a value of ``values`` whose rank is within ``tol * n`` of ``q * n``."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got)
    hi = n - 1 - values[::-1].index(got)
    target = q * n
    slack = max(tol * n, 1)
    return lo - slack <= target <= hi + 1 + slack


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pi_percentiles_within_one_percent_of_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    silver = kpis.to_silver(read_landing(spark, f"{data}/well_landing.parquet"))
    exact = defaultdict(list)
    for r in silver.where(F.col("productivity_index").isNotNull()).select("failure_type", "productivity_index").collect():
        exact[r[0]].append(r[1])
    got = {r["failure_type"]: r for r in kpis.pi_percentiles(silver).collect()}
    assert set(got) == set(exact)
    for label, values in exact.items():
        row = got[label]
        assert row["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[col], q, 0.01), (label, col)


def test_daily_median_within_one_percent_of_rank(spark, odd):
    raw = spark.read.parquet(f"{odd}/well_readings.parquet")
    counted = tel.first_copies(raw).where(tel.pressure_valid())
    exact = defaultdict(list)
    for r in counted.select("well_id", utc_day("read_at").alias("day"), "pressure_bar").collect():
        exact[(r[0], r[1])].append(r[2])
    got = tel.daily_pressure_median(raw).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["well_id"], r["day"])]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["median_pressure_bar"], 0.5, 0.01)


def test_distinct_wells_estimate(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/well_readings.parquet")
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy(utc_day("read_at")).agg(
        F.countDistinct("well_id"), F.count(F.lit(1))).collect()}
    got = {r["day"]: r["wells"] for r in tel.daily_distinct_wells(raw).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[d] - exact[d][0]) <= 0.05 * exact[d][0] for d in exact)
    assert close >= 0.95 * len(exact)
    assert all(0 <= got[d] <= exact[d][1] for d in exact)


def _fit_input(spark, rows):
    schema = T.StructType([T.StructField("porosity", T.DoubleType()), T.StructField("permeability", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_fit_recovers_an_exact_relation(spark):
    xs = [0.05 + 0.01 * i for i in range(12)]
    rows = [(x, math.exp(25 * x - 3)) for x in xs] + [(None, 1.0), (0.5, 2.0), (0.1, -1.0), (float("nan"), 1.0)]
    r = permeability_fit(_fit_input(spark, rows)).first()
    assert r["n"] == 12
    assert r["slope"] == pytest.approx(25.0, rel=1e-9)
    assert r["intercept"] == pytest.approx(-3.0, rel=1e-9)
    assert r["r2"] == pytest.approx(1.0, rel=1e-9)


def test_fit_matches_numpy_on_designs(spark, sf001):
    designs = spark.read.parquet(f"{sf001}/completion_designs.parquet")
    pts = [(r[0], r[1]) for r in designs.select("porosity", "permeability").collect()
           if r[0] is not None and r[1] is not None and not math.isnan(r[0]) and not math.isnan(r[1])
           and 0 <= r[0] <= 0.45 and r[1] > 0]
    x = np.array([p[0] for p in pts])
    y = np.log([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = permeability_fit(designs).first()
    assert got["n"] == len(pts)
    assert got["slope"] == pytest.approx(slope, rel=1e-6)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-6)
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


def test_fit_with_one_porosity_is_null(spark):
    r = permeability_fit(_fit_input(spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)])).first()
    assert r["n"] == 3 and r["slope"] is None and r["intercept"] is None and r["r2"] is None
    r = permeability_fit(_fit_input(spark, [])).first()
    assert r["n"] == 0 and r["slope"] is None


def test_pressure_trend_links_consecutive_reporting_days(spark, odd):
    raw = spark.read.parquet(f"{odd}/well_readings.parquet")
    daily = {(r["well_id"], r["day"]): r["median_pressure_bar"] for r in tel.daily_pressure_median(raw).collect()}
    days_of = defaultdict(list)
    for well, day in daily:
        days_of[well].append(day)
    rows = tel.daily_pressure_trend(raw).collect()
    assert len(rows) == len(daily)
    for r in rows:
        days = sorted(days_of[r["well_id"]])
        i = days.index(r["day"])
        assert r["median_pressure_bar"] == daily[(r["well_id"], r["day"])]
        if i == 0:
            assert r["previous_day"] is None and r["median_change_bar"] is None
        else:
            assert r["previous_day"] == days[i - 1]
            prev = daily[(r["well_id"], days[i - 1])]
            assert r["previous_median_pressure_bar"] == prev
            assert r["median_change_bar"] == pytest.approx(r["median_pressure_bar"] - prev)
