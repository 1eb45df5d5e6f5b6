"""Completion designs that no other design beats."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions.numeric import finite, measured
from petrolake.operators import engineering as eng

FRONTIER = "design_id long, well_id string, initial_production_day1 double, total_proppant double, total_fluid double"
#: Shares in which the designs left by single tasks are compared once more before all of them meet.
SHARES = 64


def unbeaten(rate: np.ndarray, proppant: np.ndarray, fluid: np.ndarray) -> np.ndarray:
    """Marks the designs that none beats: no other has as high a rate for as little of both, one of the three differing.

    Goes from the highest rate down and keeps a staircase of the least fluid for
    each amount of proppant seen so far.
    """
    triples, which = np.unique(np.column_stack([-rate, proppant, fluid]), axis=0, return_inverse=True)
    stairs_proppant: list[float] = []
    stairs_fluid: list[float] = []
    kept = np.zeros(len(triples), bool)
    for at, (_, p, f) in enumerate(triples.tolist()):
        below = bisect_right(stairs_proppant, p)
        if below and stairs_fluid[below - 1] <= f:
            continue
        kept[at] = True
        first = last = bisect_left(stairs_proppant, p)
        while last < len(stairs_fluid) and stairs_fluid[last] >= f:
            last += 1
        stairs_proppant[first:last], stairs_fluid[first:last] = [p], [f]
    return kept[which.reshape(-1)]


def design_frontier(designs: DataFrame) -> DataFrame:
    """Designs worth drilling first, with first-day rate, total proppant and total fluid.

    Designs whose efficiency is not between 0 and 1, or that lack a positive
    value of the three, are left out; equal designs all stay.  Each task first
    drops what is beaten among its own designs.  What is left is compared in
    shares and then as a whole, so the last task only sees designs that are
    hard to beat.
    """

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[unbeaten(*(rows[c].to_numpy() for c in ("initial_production_day1", "total_proppant", "total_fluid")))]

    def keep_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            left = keep(batch if left is None else pd.concat([left, batch]))
        if left is not None:
            yield left

    derived = designs.transform(eng.estimate_pressure).transform(eng.add_stage_count).transform(eng.add_proppant_intensity)
    derived = derived.transform(eng.add_conductivity).transform(eng.estimate_initial_rate).where(measured("efficiency").between(0, 1))
    rows = derived.select(
        "design_id",
        "well_id",
        finite("initial_production_day1").alias("initial_production_day1"),
        finite(measured("proppant_per_stage") * F.col("stage_count")).alias("total_proppant"),
        finite(measured("fluid_per_stage") * F.col("stage_count")).alias("total_fluid"),
    ).where("initial_production_day1 > 0 AND total_proppant > 0 AND total_fluid > 0")
    left = rows.mapInPandas(keep_each, FRONTIER)
    for share in (F.pmod(F.xxhash64("design_id"), F.lit(SHARES)), F.lit(0)):
        left = left.groupBy(share.cast("long").alias("share")).applyInPandas(lambda own: keep(own)[[c.split()[0] for c in FRONTIER.split(", ")]], FRONTIER)
    return left
