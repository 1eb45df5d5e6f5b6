"""Key performance indicators and labels of a well row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrolake.functions.numeric import ColumnLike, col, finite, is_true, safe_divide

PI_SCALE = 100.0
HEALTHY_LABEL = "NONE"
# A second spelling of the healthy label; comparing with it reproduces flags
# of tables that spelled it this way (it flags every NONE well).
LEGACY_HEALTHY_LABEL = "None"


def productivity_index(
    rate: ColumnLike = "initial_production_day1",
    pressure: ColumnLike = "reservoir_pressure",
    scale: float = PI_SCALE,
) -> Column:
    """``rate / pressure * scale``, divided first and unrounded.

    NULL when either input is NULL or NaN or the pressure is zero; never NaN
    or infinite.
    """
    return finite(safe_divide(rate, pressure) * F.lit(scale))


def is_anomalous(label: ColumnLike = "failure_type", healthy: str = HEALTHY_LABEL) -> Column:
    """True when the label differs from ``healthy`` exactly; NULL label gives false."""
    return is_true(col(label) != F.lit(healthy))
