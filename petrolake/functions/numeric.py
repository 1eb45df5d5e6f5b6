"""Null-safe numeric helpers.

Spark treats NaN as a number larger than every other double, so ``NaN > 0``
is true and NaN sorts first in a descending order.  In well data NaN means
"not measured", so the helpers here turn it into NULL before any comparison
or arithmetic.  Division uses ``try_divide``, which gives NULL for a zero
divisor whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measured(c: ColumnLike) -> Column:
    """The value of a double column with NaN read as NULL."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite(c: ColumnLike) -> Column:
    """``c`` where it is a finite number, NULL where it is NaN or infinite."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator``; NULL for NULL, NaN or a zero divisor."""
    return F.try_divide(measured(numerator), measured(denominator))


def is_true(predicate: Column) -> Column:
    """A predicate with NULL read as false, so it is never NULL."""
    return F.coalesce(predicate, F.lit(False))
