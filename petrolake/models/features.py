"""Model features shared by the screen-out and initial-rate models.

Training rows are the current silver wells (the latest valid delivery of
each well); scoring rows are completion designs turned into forecast rows.
Both expose the same landing columns, so one feature definition serves both.
Features are plain column expressions; rows with a missing or non-finite
feature are left out of training and get a NULL score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.functions.numeric import finite, measured
from petrolake.operators import engineering as eng
from petrolake.plans.upsert import merge_current, valid_delivery_rows


def current_wells(landing: DataFrame) -> DataFrame:
    """One row per well: its latest delivery that passes the silver rules."""
    return merge_current(None, valid_delivery_rows(landing))


def forecast_rows(designs: DataFrame) -> DataFrame:
    """Completion designs as forecast well rows (landing columns plus design id)."""
    return eng.forecast_designs(designs)


def positive_log(c: str) -> Column:
    """``ln(c)`` for positive values, NULL otherwise."""
    x = measured(c)
    return F.when(x > F.lit(0.0), F.log(x))


def all_present(cols: list[str]) -> Column:
    """True when every named column is a finite number."""
    ok = F.lit(True)
    for c in cols:
        ok = ok & finite(c).isNotNull()
    return ok
