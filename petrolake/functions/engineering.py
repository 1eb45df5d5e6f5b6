"""Well-engineering derivations as column expressions.

Each function returns one Spark ``Column`` built only from built-in
expressions, so a whole forecast compiles into a single whole-stage-codegen
projection with no shuffle.  NaN inputs are read as NULL, a zero divisor
gives NULL, and nothing is clamped: a pressure below the flowing pressure
gives a negative rate.  Arithmetic keeps the order in which the formulas are
written, so results are reproducible to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrolake.functions.numeric import ColumnLike, col, is_true, measured, safe_divide

# Model constants: log-linear permeability-porosity relation.
PERM_SLOPE = 25.0
PERM_INTERCEPT = -3.0
# Hydrostatic pressure gradient, bar per metre of true vertical depth.
PRESSURE_GRADIENT = 0.14
# Initial-rate model: pay thickness, flowing bottom-hole pressure (bar) and
# the divisor of the simplified inflow equation.
PAY_THICKNESS = 50.0
FLOWING_PRESSURE = 50.0
RATE_DIVISOR = 1000.0
# Cumulative-oil expression: decline factor, horizon in days, exponent, scale.
DECLINE = 0.6
HORIZON_DAYS = 90.0
DECLINE_EXPONENT = -0.5
CUMULATIVE_SCALE = 30.0
# Screen-out rule (strict bounds) and the cut applied to cumulative oil.
SCREENOUT_PROPPANT_ABOVE = 350.0
SCREENOUT_PERM_BELOW = 0.05
SCREENOUT_DERATE = 0.1
SCREENOUT = "SCREENOUT"
HEALTHY = "NONE"


def permeability_estimate(
    porosity: ColumnLike = "porosity",
    residual: ColumnLike | None = None,
    slope: float = PERM_SLOPE,
    intercept: float = PERM_INTERCEPT,
) -> Column:
    """``exp(slope * porosity + intercept + residual)``; a NULL residual is 0."""
    exponent = F.lit(slope) * measured(porosity) + F.lit(intercept)
    if residual is not None:
        exponent = exponent + F.coalesce(measured(residual), F.lit(0.0))
    return F.exp(exponent)


def pressure_from_depth(depth: ColumnLike = "tvd_depth", gradient: float = PRESSURE_GRADIENT) -> Column:
    """Reservoir pressure in bar from true vertical depth in metres."""
    return measured(depth) * F.lit(gradient)


def stage_count(length: ColumnLike = "lateral_length", spacing: ColumnLike = "stage_spacing") -> Column:
    """Fracture stages: ``length / spacing`` truncated toward zero, as bigint."""
    return safe_divide(length, spacing).try_cast("long")


def proppant_intensity(
    proppant: ColumnLike = "proppant_per_stage",
    stages: ColumnLike = "stage_count",
    length: ColumnLike = "lateral_length",
) -> Column:
    """Proppant per unit of lateral: ``proppant * stages / length``."""
    return F.try_divide(measured(proppant) * col(stages), measured(length))


def conductivity_factor(intensity: ColumnLike = "proppant_intensity") -> Column:
    """``ln(1 + intensity)``; NULL where the intensity is at most -1."""
    x = measured(intensity)
    return F.when(x > F.lit(-1.0), F.log(F.lit(1.0) + x))


def initial_rate(
    permeability: ColumnLike = "permeability",
    pressure: ColumnLike = "reservoir_pressure",
    stages: ColumnLike = "stage_count",
    conductivity: ColumnLike = "conductivity_factor",
    efficiency: ColumnLike = "efficiency",
    thickness: float = PAY_THICKNESS,
    flowing_pressure: float = FLOWING_PRESSURE,
) -> Column:
    """First-day oil rate of the simplified inflow equation, times efficiency."""
    return (
        measured(permeability)
        * F.lit(thickness)
        * (measured(pressure) - F.lit(flowing_pressure))
        * col(stages)
        * measured(conductivity)
        / F.lit(RATE_DIVISOR)
        * measured(efficiency)
    )


def cumulative_oil(
    rate: ColumnLike = "initial_production_day1",
    decline: float = DECLINE,
    days: float = HORIZON_DAYS,
    scale: float = CUMULATIVE_SCALE,
) -> Column:
    """Cumulative oil over ``days`` from the first-day rate (fixed decline form)."""
    shape = F.lit(1.0) - F.pow(F.lit(1.0) + F.lit(decline) * F.lit(days), F.lit(DECLINE_EXPONENT))
    return measured(rate) / F.lit(decline) * shape * F.lit(scale)


def screenout_rule(
    proppant: ColumnLike = "proppant_per_stage",
    permeability: ColumnLike = "permeability",
    proppant_above: float = SCREENOUT_PROPPANT_ABOVE,
    perm_below: float = SCREENOUT_PERM_BELOW,
) -> Column:
    """Heavy proppant into tight rock: both bounds strict, never NULL."""
    return is_true(
        (measured(proppant) > F.lit(proppant_above)) & (measured(permeability) < F.lit(perm_below))
    )
