"""Invariants over generated well rows with NULL, NaN, bounds and label variants."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petrolake.operators import dedup, kpis, quality
from petrolake.schemas import LANDING_SCHEMA

# Generated, made-up well rows for the test.
measure = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, 0.45, -0.01, 0.46, 1.5, 25.0, -5.0, 50.0]),
    st.floats(min_value=-100, max_value=1000, allow_nan=False, allow_infinity=False),
)
label = st.sampled_from([None, "NONE", "None", "none", " NONE ", "SCREENOUT", "ScreenOut"])
well_row = st.tuples(
    st.one_of(st.none(), st.sampled_from([f"w{i}" for i in range(6)])),
    measure,
    measure,
    measure,
    label,
    st.sampled_from(["a.parquet", "b.parquet"]),
)


def _frame(spark, rows):
    out = []
    for wid, phi, p, q, lab, file in rows:
        row = {f.name: None for f in LANDING_SCHEMA.fields}
        row.update(well_id=wid, porosity=phi, reservoir_pressure=p, initial_production_day1=q,
                   failure_type=lab, landing_file=file)
        out.append(tuple(row[f.name] for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(out, LANDING_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(well_row, min_size=0, max_size=25))
def test_silver_invariants(spark, rows):
    df = _frame(spark, rows)
    silver = kpis.to_silver(df).collect()
    rejected = quality.quarantine_rows(df).collect()
    assert len(silver) + len(rejected) == len(rows)
    for r in silver:
        assert 0.0 <= r["porosity"] <= 0.45 and r["reservoir_pressure"] > 0
        assert not math.isnan(r["porosity"]) and not math.isnan(r["reservoir_pressure"])
        pi = r["productivity_index"]
        assert pi is None or math.isfinite(pi)
        assert r["is_anomalous"] == (r["failure_type"] is not None and r["failure_type"] != "NONE")
    assert all(r["reject_reason"] in ("porosity", "pressure", "porosity,pressure") for r in rejected)

    top = kpis.top_wells(kpis.to_silver(df)).collect()
    assert len(top) == min(5, len(silver))
    pis = [r["productivity_index"] for r in top]
    known = [p for p in pis if p is not None]
    assert known == sorted(known, reverse=True) and pis[: len(known)] == known
    exceptional = kpis.exceptional_wells(kpis.top_wells(kpis.to_silver(df))).collect()
    assert all(r in top and r["productivity_index"] > 100 for r in exceptional)

    summary = kpis.field_health_summary(kpis.to_silver(df)).collect()
    assert sum(r["total_wells"] for r in summary) == sum(r["well_id"] is not None for r in silver)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(well_row, min_size=0, max_size=25))
def test_repartitioning_changes_nothing(spark, rows):
    df = _frame(spark, rows + rows[:3])
    a = kpis.field_health_summary(kpis.to_silver(df)).collect()
    b = kpis.field_health_summary(kpis.to_silver(df.repartition(7))).collect()
    def key(r):
        return (r["failure_type"] is None, r["failure_type"] or "")

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x["failure_type"] == y["failure_type"] and x["total_wells"] == y["total_wells"]
        assert (x["avg_pi"] is None and y["avg_pi"] is None) or math.isclose(x["avg_pi"], y["avg_pi"], rel_tol=1e-9)
    assert dedup.exact_dedup(df).count() == dedup.exact_dedup(df.repartition(5)).count()
    report = quality.landing_quality_report(df).collect()
    assert sum(r["rows"] for r in report) == len(rows) + len(rows[:3])
    assert all(r["repeated_rows"] >= 0 and r["kept_rows"] <= r["rows"] for r in report)
    assert sum(r["repeated_rows"] for r in report) == df.count() - df.distinct().count()
    latest = dedup.latest_per_key(df, "well_id", ["landed_at", "landing_file"]).where(F.col("well_id").isNotNull())
    assert latest.count() == df.where(F.col("well_id").isNotNull()).select("well_id").distinct().count()
