"""Completion-design derivations as ``DataFrame -> DataFrame`` steps.

Every step adds or replaces columns with one narrow projection; chained
through ``DataFrame.transform`` they collapse into a single projection over
the scan, with no shuffle and no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions import engineering as E
from petrolake.functions.numeric import measured

FORECAST_COLUMNS = [
    "design_id",
    "well_id",
    "porosity",
    "permeability",
    "tvd_depth",
    "reservoir_pressure",
    "lateral_length",
    "stage_count",
    "proppant_per_stage",
    "fluid_per_stage",
    "proppant_intensity",
    "initial_production_day1",
    "cum_oil_3m",
    "failure_type",
]


def estimate_permeability(
    df: DataFrame,
    slope: float = E.PERM_SLOPE,
    intercept: float = E.PERM_INTERCEPT,
    residual_col: str | None = "perm_residual",
    name: str = "permeability_estimate",
) -> DataFrame:
    """Log-linear permeability from porosity; a missing residual column means 0."""
    residual = residual_col if residual_col and residual_col in df.columns else None
    return df.withColumn(name, E.permeability_estimate("porosity", residual, slope, intercept))


def estimate_pressure(df: DataFrame, gradient: float = E.PRESSURE_GRADIENT) -> DataFrame:
    """``reservoir_pressure = tvd_depth * gradient``."""
    return df.withColumn("reservoir_pressure", E.pressure_from_depth("tvd_depth", gradient))


def add_stage_count(df: DataFrame, spacing_col: str = "stage_spacing") -> DataFrame:
    """``stage_count = lateral_length / spacing``, truncated toward zero."""
    return df.withColumn("stage_count", E.stage_count("lateral_length", spacing_col))


def add_proppant_intensity(df: DataFrame) -> DataFrame:
    """``proppant_intensity = proppant_per_stage * stage_count / lateral_length``."""
    return df.withColumn("proppant_intensity", E.proppant_intensity())


def add_conductivity(df: DataFrame) -> DataFrame:
    """``conductivity_factor = ln(1 + proppant_intensity)``."""
    return df.withColumn("conductivity_factor", E.conductivity_factor())


def estimate_initial_rate(
    df: DataFrame,
    thickness: float = E.PAY_THICKNESS,
    flowing_pressure: float = E.FLOWING_PRESSURE,
    efficiency_col: str = "efficiency",
) -> DataFrame:
    """``initial_production_day1`` from permeability, drawdown, stages, conductivity, efficiency."""
    rate = E.initial_rate(
        efficiency=efficiency_col, thickness=thickness, flowing_pressure=flowing_pressure
    )
    return df.withColumn("initial_production_day1", rate)


def estimate_cumulative_oil(
    df: DataFrame,
    decline: float = E.DECLINE,
    days: float = E.HORIZON_DAYS,
    scale: float = E.CUMULATIVE_SCALE,
) -> DataFrame:
    """``cum_oil_3m`` from the first-day rate with the fixed decline expression."""
    return df.withColumn("cum_oil_3m", E.cumulative_oil("initial_production_day1", decline, days, scale))


def label_screenouts(
    df: DataFrame,
    proppant_above: float = E.SCREENOUT_PROPPANT_ABOVE,
    perm_below: float = E.SCREENOUT_PERM_BELOW,
) -> DataFrame:
    """``failure_type = 'SCREENOUT'`` where the rule holds; other rows keep their
    label, or NULL when the column is new."""
    rule = E.screenout_rule(proppant_above=proppant_above, perm_below=perm_below)
    current = F.col("failure_type") if "failure_type" in df.columns else F.lit(None).cast("string")
    return df.withColumn("failure_type", F.when(rule, F.lit(E.SCREENOUT)).otherwise(current))


def derate_screenouts(
    df: DataFrame,
    factor: float = E.SCREENOUT_DERATE,
    proppant_above: float = E.SCREENOUT_PROPPANT_ABOVE,
    perm_below: float = E.SCREENOUT_PERM_BELOW,
) -> DataFrame:
    """Multiply ``cum_oil_3m`` by ``factor`` on screened-out rows (apply once)."""
    rule = E.screenout_rule(proppant_above=proppant_above, perm_below=perm_below)
    oil = F.col("cum_oil_3m")
    return df.withColumn("cum_oil_3m", F.when(rule, oil * F.lit(factor)).otherwise(oil))


def fill_failure_type(df: DataFrame, healthy: str = E.HEALTHY) -> DataFrame:
    """A NULL ``failure_type`` becomes ``healthy``; every other label stays as is."""
    return df.withColumn("failure_type", F.coalesce(F.col("failure_type"), F.lit(healthy)))


def screenout_count(
    df: DataFrame,
    proppant_above: float = E.SCREENOUT_PROPPANT_ABOVE,
    perm_below: float = E.SCREENOUT_PERM_BELOW,
) -> DataFrame:
    """One row, ``screenout_wells``: rows matching the rule (0 on empty input)."""
    rule = E.screenout_rule(proppant_above=proppant_above, perm_below=perm_below)
    return df.agg(F.count_if(rule).cast("long").alias("screenout_wells"))


def forecast_designs(designs: DataFrame) -> DataFrame:
    """Completion designs to forecast well rows with the landing columns.

    Pressure, stages, intensity, conductivity, rate, cumulative oil, the
    screen-out cut and label, in that order; NaN inputs are read as NULL.
    The measured permeability is used.
    """
    return add_forecast(designs).select(*FORECAST_COLUMNS)


def add_forecast(designs: DataFrame) -> DataFrame:
    """Designs with every forecast column added; the design columns stay."""
    return (
        designs.transform(estimate_pressure)
        .transform(add_stage_count)
        .transform(add_proppant_intensity)
        .transform(add_conductivity)
        .transform(estimate_initial_rate)
        .transform(estimate_cumulative_oil)
        .transform(derate_screenouts)
        .withColumn("failure_type", F.lit(None).cast("string"))
        .transform(label_screenouts)
        .transform(fill_failure_type)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every double column with NaN stored as NULL; other columns unchanged."""
    out = [
        measured(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*out)
