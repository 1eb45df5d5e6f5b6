"""Calibration of the log-linear permeability-porosity relation.

Least squares of ``ln(permeability)`` on porosity is a one-pass aggregate:
Spark's ``regr_slope``, ``regr_intercept`` and ``regr_r2`` keep running
central moments per task and merge them, so the fit costs one scan and a
single-row shuffle, however large the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions import quality
from petrolake.functions.numeric import is_true


def fit_rows(designs: DataFrame) -> DataFrame:
    """Rows usable for the fit: porosity in the silver range, permeability above 0."""
    perm = F.col("permeability")
    usable = quality.porosity_ok("porosity") & is_true((perm > F.lit(0.0)) & ~F.isnan(perm))
    return designs.where(usable).select(F.col("porosity").alias("x"), F.log(perm).alias("y"))


def permeability_fit(designs: DataFrame) -> DataFrame:
    """One row: ``slope``, ``intercept``, ``n`` and ``r2`` of ``ln(k) = slope * phi + intercept``.

    Fewer than two distinct porosity values leave slope, intercept and r2 NULL.
    """
    rows = fit_rows(designs)
    moments = rows.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n"),
        F.regr_r2("y", "x").alias("r2"),
        F.var_pop("x").alias("_var_x"),
    )
    degenerate = F.col("_var_x").isNull() | (F.col("_var_x") <= F.lit(0.0))
    return moments.select(
        F.when(~degenerate, F.col("slope")).alias("slope"),
        F.when(~degenerate, F.col("intercept")).alias("intercept"),
        F.col("n").cast("long").alias("n"),
        F.when(~degenerate, F.col("r2")).alias("r2"),
    )
