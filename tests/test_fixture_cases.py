"""Hand-written edge cases: bounds, NULL, NaN, ties, label case, zero divisors, empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.operators import engineering as eng
from petrolake.operators import kpis, quality
from petrolake.schemas import DESIGN_SCHEMA, LANDING_SCHEMA

NAN = float("nan")

# Made-up well rows for the test: (well_id, porosity, reservoir_pressure, initial rate, failure_type)
SILVER_CASES = [
    ("w01", 0.12, 400.0, 600.0, "NONE"),
    ("w02", 0.0, 400.0, 600.0, "NONE"),
    ("w03", 0.45, 400.0, 400.0, "SCREENOUT"),
    ("w04", 0.46, 400.0, 900.0, "NONE"),
    ("w05", -0.01, 400.0, 900.0, "NONE"),
    ("w06", None, 400.0, 900.0, "NONE"),
    ("w07", 0.12, 0.0, 900.0, "NONE"),
    ("w08", 0.12, -5.0, 900.0, "NONE"),
    ("w09", 0.12, None, 900.0, "NONE"),
    ("w10", 0.12, NAN, 900.0, "NONE"),
    ("w11", 0.12, 400.0, 200.0, None),
    ("w12", 0.12, 400.0, 100.0, "None"),
    ("w13", 0.12, 400.0, None, "NONE"),
    ("w14", 0.12, 400.0, NAN, "NONE"),
    (None, 0.12, 400.0, 300.0, "NONE"),
]


@pytest.fixture(scope="module")
def wells(spark):
    rows = []
    for wid, phi, p, q, label in SILVER_CASES:
        row = {f.name: None for f in LANDING_SCHEMA.fields}
        row.update(well_id=wid, well_name=f"name-{wid}", porosity=phi, reservoir_pressure=p,
                   initial_production_day1=q, failure_type=label, landing_file="f.parquet")
        rows.append(tuple(row[f.name] for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _by_id(df, col):
    return {r["well_id"]: r[col] for r in df.collect()}


def test_silver_keeps_the_right_rows(wells):
    kept = sorted(_by_id(kpis.to_silver(wells), "well_id"), key=lambda k: (k is None, k))
    assert kept == ["w01", "w02", "w03", "w11", "w12", "w13", "w14", None]


def test_productivity_index_values(wells):
    pi = _by_id(kpis.to_silver(wells), "productivity_index")
    assert pi == {"w01": 150.0, "w02": 150.0, "w03": 100.0, "w11": 50.0, "w12": 25.0,
                  "w13": None, "w14": None, None: 75.0}


def test_pi_is_null_for_zero_pressure_and_never_nan(wells):
    pi = _by_id(kpis.add_productivity_index(wells), "productivity_index")
    assert pi["w07"] is None and pi["w10"] is None and pi["w14"] is None
    assert pi["w08"] == 900.0 / -5.0 * 100
    assert all(v is None or math.isfinite(v) for v in pi.values())


def test_anomaly_flags_for_both_labels(wells):
    flags = {r["well_id"]: (r["is_anomalous"], r["is_anomalous_reference"])
             for r in quality.flag_anomalous_both(kpis.to_silver(wells).drop("is_anomalous")).collect()}
    assert flags == {
        "w01": (False, True), "w02": (False, True), "w03": (True, True), "w11": (False, False),
        "w12": (True, False), "w13": (False, True), "w14": (False, True), None: (False, True),
    }


def test_silver_row_count(wells, spark):
    assert quality.silver_row_count(wells).first()["row_count"] == 8
    assert quality.silver_row_count(wells.limit(0)).first()["row_count"] == 0


def test_top_wells_order_and_ties(wells):
    top = kpis.top_wells(kpis.to_silver(wells))
    assert [r["well_id"] for r in top.collect()] == ["w01", "w02", "w03", None, "w11"]
    assert [r["well_id"] for r in kpis.top_wells(kpis.to_silver(wells), k=1).collect()] == ["w01"]


def test_exceptional_wells_strictly_above(wells):
    ex = kpis.exceptional_wells(kpis.top_wells(kpis.to_silver(wells)))
    assert sorted(r["well_id"] for r in ex.collect()) == ["w01", "w02"]


def test_top_wells_report_rounds_and_orders(wells):
    rep = kpis.top_wells_report(kpis.top_wells(kpis.to_silver(wells))).collect()
    assert [(r["well_name"], r["PI"]) for r in rep] == [
        ("name-w01", 150.0), ("name-w02", 150.0), ("name-w03", 100.0), ("name-None", 75.0), ("name-w11", 50.0)]


def test_field_health_summary_groups(wells):
    got = {r["failure_type"]: (r["total_wells"], r["avg_pi"])
           for r in kpis.field_health_summary(kpis.to_silver(wells)).collect()}
    assert got == {"NONE": (4, 125.0), "SCREENOUT": (1, 100.0), "None": (1, 25.0), None: (1, 50.0)}


def test_empty_input(wells):
    empty = kpis.to_silver(wells.limit(0))
    assert kpis.top_wells(empty).count() == 0
    assert kpis.exceptional_wells(kpis.top_wells(empty)).count() == 0
    assert kpis.field_health_summary(empty).count() == 0


def test_quarantine_reasons(wells):
    got = _by_id(quality.quarantine_rows(wells), "reject_reason")
    assert got == {"w04": "porosity", "w05": "porosity", "w06": "porosity", "w07": "pressure",
                   "w08": "pressure", "w09": "pressure", "w10": "pressure"}


# Made-up completion designs for the test: (id, permeability, tvd_depth, lateral_length, stage_spacing, proppant_per_stage)
DESIGN_CASES = [
    ("f1", 1.0, 3000.0, 2500.0, 75.0, 200.0),
    ("f2", 0.04, 3000.0, 2000.0, 75.0, 360.0),
    ("f3", 0.05, 3000.0, 2000.0, 75.0, 360.0),
    ("f4", 0.04, 3000.0, 2000.0, 75.0, 350.0),
    ("f5", 1.0, 250.0, 2500.0, 75.0, 200.0),
    ("f6", 1.0, 3000.0, 2500.0, 0.0, 200.0),
]
# pressure, stages, intensity, conductivity, rate, cumulative oil, label
DESIGN_EXPECTED = {
    "f1": (420, 33, 2.64, 1.292, 631.0048, 27296.0078, "NONE"),
    "f2": (420, 26, 4.68, 1.737, 26.7352, 115.6509, "SCREENOUT"),
    "f3": (420, 26, 4.68, 1.737, 33.4189, 1445.6366, "NONE"),
    "f4": (420, 26, 4.55, 1.7138, 26.3788, 1141.0932, "NONE"),
    "f5": (35, 33, 2.64, 1.292, -25.5813, -1106.5949, "NONE"),
    "f6": (420, None, None, None, None, None, "NONE"),
}


@pytest.fixture(scope="module")
def designs(spark):
    rows = []
    for i, (name, k, z, length, spacing, prop) in enumerate(DESIGN_CASES):
        row = {f.name: None for f in DESIGN_SCHEMA.fields}
        row.update(design_id=i, well_id=name, revision=1, porosity=0.12, permeability=k, tvd_depth=z,
                   lateral_length=length, stage_spacing=spacing, proppant_per_stage=prop,
                   fluid_per_stage=300.0, efficiency=0.8)
        rows.append(tuple(row[f.name] for f in DESIGN_SCHEMA.fields))
    return spark.createDataFrame(rows, DESIGN_SCHEMA)


def _close(a, b, places=4):
    if a is None or b is None:
        return a is None and b is None
    return round(a, places) == pytest.approx(b, abs=1.5 * 10 ** -places)


def test_engineering_chain(designs):
    df = eng.add_conductivity(eng.add_proppant_intensity(eng.add_stage_count(eng.estimate_pressure(designs))))
    df = eng.derate_screenouts(eng.estimate_cumulative_oil(eng.estimate_initial_rate(df)))
    df = eng.fill_failure_type(eng.label_screenouts(df.withColumn("failure_type", F.lit(None).cast("string"))))
    got = {r["well_id"]: r for r in df.collect()}
    for name, (p, n, inten, cond, rate, oil, label) in DESIGN_EXPECTED.items():
        r = got[name]
        assert _close(r["reservoir_pressure"], p)
        assert r["stage_count"] == n
        assert _close(r["proppant_intensity"], inten)
        assert _close(r["conductivity_factor"], cond)
        assert _close(r["initial_production_day1"], rate)
        assert _close(r["cum_oil_3m"], oil)
        assert r["failure_type"] == label


def test_forecast_matches_chain(designs):
    got = {r["well_id"]: r for r in eng.forecast_designs(designs).collect()}
    for name, (_, n, _, _, rate, oil, label) in DESIGN_EXPECTED.items():
        assert got[name]["stage_count"] == n
        assert _close(got[name]["initial_production_day1"], rate)
        assert _close(got[name]["cum_oil_3m"], oil)
        assert got[name]["failure_type"] == label


def test_screenout_count_on_bounds(designs):
    assert eng.screenout_count(designs).first()["screenout_wells"] == 1
    assert eng.screenout_count(designs.limit(0)).first()["screenout_wells"] == 0


def test_screenout_label_leaves_others_null(designs):
    got = {r["well_id"]: r["failure_type"] for r in eng.label_screenouts(designs).collect()}
    assert got == {"f1": None, "f2": "SCREENOUT", "f3": None, "f4": None, "f5": None, "f6": None}


def test_nan_inputs_give_null(spark):
    row = {f.name: None for f in DESIGN_SCHEMA.fields}
    row.update(design_id=1, permeability=NAN, tvd_depth=NAN, lateral_length=2000.0, stage_spacing=NAN,
               proppant_per_stage=NAN, efficiency=0.8, porosity=NAN)
    df = spark.createDataFrame([tuple(row[f.name] for f in DESIGN_SCHEMA.fields)], DESIGN_SCHEMA)
    r = eng.forecast_designs(df).first()
    assert r["reservoir_pressure"] is None and r["stage_count"] is None
    assert r["initial_production_day1"] is None and r["failure_type"] == "NONE"
    est = eng.estimate_permeability(df).first()["permeability_estimate"]
    assert est is None


@pytest.mark.parametrize("phi,residual,expected", [
    (0.04, None, 0.1353), (0.12, None, 1.0), (0.20, None, 7.3891), (0.12, 0.5, 1.6487), (0.12, None, 1.0)])
def test_permeability_estimate(spark, phi, residual, expected):
    schema = T.StructType([T.StructField("porosity", T.DoubleType()), T.StructField("perm_residual", T.DoubleType())])
    df = spark.createDataFrame([(phi, residual)], schema)
    assert round(eng.estimate_permeability(df).first()["permeability_estimate"], 4) == expected
    assert round(eng.estimate_permeability(df.drop("perm_residual")).first()["permeability_estimate"], 4) == round(
        math.exp(25 * phi - 3), 4)
