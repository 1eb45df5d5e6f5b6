"""Silver quality rules as predicates.

A row passes a rule only when the measure is present, is not NaN and lies in
the allowed range.  The ``_ok`` predicates are never NULL and serve as flags.
The ``keep_`` predicates are for filters: plain comparisons, NULL where the
measure is, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrolake.functions.numeric import ColumnLike, col, is_true

POROSITY_LOW = 0.0
POROSITY_HIGH = 0.45
PRESSURE_ABOVE = 0.0

POROSITY_REASON = "porosity"
PRESSURE_REASON = "pressure"


def keep_porosity(c: ColumnLike = "porosity", low: float = POROSITY_LOW, high: float = POROSITY_HIGH) -> Column:
    """``low <= porosity <= high`` as a filter condition."""
    x = col(c)
    return (x >= F.lit(low)) & (x <= F.lit(high)) & ~F.isnan(x)


def keep_pressure(c: ColumnLike = "reservoir_pressure", above: float = PRESSURE_ABOVE) -> Column:
    """``pressure > above`` as a filter condition."""
    x = col(c)
    return (x > F.lit(above)) & ~F.isnan(x)


def keep_silver() -> Column:
    """Both silver rules as a filter condition."""
    return keep_porosity() & keep_pressure()


def porosity_ok(
    c: ColumnLike = "porosity", low: float = POROSITY_LOW, high: float = POROSITY_HIGH
) -> Column:
    """``low <= porosity <= high``, both ends included; NULL and NaN fail."""
    return is_true(keep_porosity(c, low, high))


def pressure_ok(c: ColumnLike = "reservoir_pressure", above: float = PRESSURE_ABOVE) -> Column:
    """``pressure > above``, strictly; NULL and NaN fail."""
    return is_true(keep_pressure(c, above))


def silver_ok(porosity: ColumnLike = "porosity", pressure: ColumnLike = "reservoir_pressure") -> Column:
    """Both silver rules hold."""
    return porosity_ok(porosity) & pressure_ok(pressure)


def reject_reason(porosity: ColumnLike = "porosity", pressure: ColumnLike = "reservoir_pressure") -> Column:
    """Comma-separated names of the failed rules; NULL when both pass."""
    return F.when(
        ~silver_ok(porosity, pressure),
        F.concat_ws(
            ",",
            F.when(~porosity_ok(porosity), F.lit(POROSITY_REASON)),
            F.when(~pressure_ok(pressure), F.lit(PRESSURE_REASON)),
        ),
    )
