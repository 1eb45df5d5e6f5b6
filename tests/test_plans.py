"""Physical plans: pushed filters, pruned columns, top-k without sort, no Python."""

from __future__ import annotations

import pytest

from petrolake.operators import kpis
from petrolake.plans.reference_sql import all_reference_sql
from petrolake.sources import read_landing
from tests.queries import query


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_filters_reach_the_scan(spark, odd):
    silver = kpis.to_silver(read_landing(spark, f"{odd}/well_landing.parquet"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    pushed = _plan(silver).split("PushedFilters: [")[1].split("]")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    for bound in ("GreaterThanOrEqual(porosity,0.0)", "LessThanOrEqual(porosity,0.45)", "GreaterThan(reservoir_pressure,0.0)"):
        assert bound in pushed


def test_top_wells_is_take_ordered_over_pruned_scan(spark, odd):
    top = query("top_performing_wells")(spark, odd)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan and "Exchange" not in plan.replace("TakeOrderedAndProject", "")
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "fluid_per_stage" not in read_schema and "cum_oil_3m" not in read_schema


def test_engineering_forecast_is_one_stage(spark, odd):
    plan = _plan(query("cumulative_oil")(spark, odd))
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", sorted(n for n in all_reference_sql() if not n.startswith("telemetry_")
                                        and n not in {"gold_build", "gold_reports", "medallion_refresh",
                                                      "layer_overwrite", "landing_export", "silver_quarantine",
                                                      "silver_upsert", "design_forecast"}))
def test_no_python_in_query_plans(spark, odd, name):
    plan = _plan(query(name)(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bronze_and_silver_jobs_do_not_shuffle(spark, odd):
    from petrolake.plans import jobs

    bronze = jobs.bronze_rows(spark, f"{odd}/well_landing.parquet")
    assert "Exchange" not in _plan(bronze)
    assert "Exchange" not in _plan(jobs.silver_rows(bronze))


def test_forecast_error_reads_rate_inputs_only(spark, odd):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    scans = [s.split("\n")[0] for s in _plan(query("design_forecast_error")(spark, odd)).split("ReadSchema: ")[1:]]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    designs = next(s for s in scans if "design_id" in s)
    assert "efficiency" in designs and "fluid_per_stage" not in designs and "perm_residual" not in designs


def test_summaries_aggregate_partially_before_the_shuffle(spark, odd):
    plan = _plan(query("field_health_summary")(spark, odd))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan
    plan = _plan(query("landing_quality_report")(spark, odd))
    assert "partial_" in plan and "SortAggregate" not in plan
