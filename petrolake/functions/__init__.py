"""Column expressions: quality rules, engineering derivations, KPIs, time parts."""

from petrolake.functions.engineering import (
    conductivity_factor,
    cumulative_oil,
    initial_rate,
    permeability_estimate,
    pressure_from_depth,
    proppant_intensity,
    screenout_rule,
    stage_count,
)
from petrolake.functions.kpi import is_anomalous, productivity_index
from petrolake.functions.numeric import finite, is_true, measured, safe_divide
from petrolake.functions.quality import porosity_ok, pressure_ok, reject_reason, silver_ok
from petrolake.functions.timeparts import utc_day, utc_hour_start, whole_seconds_between

__all__ = [
    "conductivity_factor",
    "cumulative_oil",
    "finite",
    "initial_rate",
    "is_anomalous",
    "is_true",
    "measured",
    "permeability_estimate",
    "porosity_ok",
    "pressure_from_depth",
    "pressure_ok",
    "productivity_index",
    "proppant_intensity",
    "reject_reason",
    "safe_divide",
    "screenout_rule",
    "silver_ok",
    "stage_count",
    "utc_day",
    "utc_hour_start",
    "whole_seconds_between",
]
