"""Delivered wells that resemble a completion design most (exact nearest neighbours).

Borders drawn from a sample cut the wells into leaves of about a thousand.  The
wells of a design's own leaf bound how far its nearest wells can be, and it then
only meets the leaves within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions import quality
from petrolake.functions.numeric import finite, measured
from petrolake.session import stored

#: What makes wells alike, each with the difference that counts as one unit of distance.
UNITS = {"porosity": 0.03, "tvd_depth": 300.0, "lateral_length": 500.0, "proppant_per_stage": 50.0}
ANALOGUES = 5
#: Most wells in the sample that draws the borders; only their place depends on it, not the result.
SAMPLE = 200_000
#: One well in so many is sampled, and a leaf holds up to ``LEAF`` of the sample.
EVERY = 64
LEAF = 32
#: Most designs of a leaf that one task group bounds.
CROWD = 20_000

_AXES = [f"x{i}" for i in range(len(UNITS))]


def _scaled() -> list[Column]:
    return [(finite(name) / unit).alias(axis) for axis, (name, unit) in zip(_AXES, UNITS.items())]


def _all_present(df: DataFrame) -> DataFrame:
    return df.dropna(subset=_AXES)


def delivered_wells(landing: DataFrame) -> DataFrame:
    """Each well's measures and first-day rate from its latest valid delivery."""
    valid = landing.where(quality.keep_silver() & F.col("well_id").isNotNull())
    values = [measured(c).alias(c) for c in (*UNITS, "initial_production_day1")]
    return valid.groupBy("well_id").agg(F.max(F.struct("landed_at", *values)).alias("latest")).select("well_id", "latest.*")


def _borders(sample: np.ndarray) -> np.ndarray:
    """Cuts that halve the sample again and again: axis (-1 in a leaf), value, and number of the lower half."""
    parts, cuts = [sample], []
    for part in parts:  # grows by the halves of each part
        axis, value, lower = -1, 0.0, 0
        if len(part) > LEAF and (spread := np.ptp(part, axis=0)).max() > 0:
            axis = int(spread.argmax())
            along = part[:, axis]
            value = min(np.median(along), along[along < along.max()].max())
            lower = len(parts)
            parts += [part[along <= value], part[along > value]]
        cuts.append((axis, value, lower))
    return np.array(cuts)


def _leaves(cuts: np.ndarray, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``at`` and a leaf that lies within its ``reach``."""
    axis, value, lower = cuts[:, 0].astype(int), cuts[:, 1], cuts[:, 2].astype(int)
    row, part, rows, leaves = np.arange(len(at)), np.zeros(len(at), int), [], []
    while len(row):
        ends = axis[part] < 0
        rows.append(row[ends])
        leaves.append(part[ends])
        row, part = row[~ends], part[~ends]
        x, cut, far = at[row, axis[part]], value[part], reach[row]
        below, above = x - far <= cut, x + far > cut
        row, part = np.concatenate([row[below], row[above]]), np.concatenate([lower[part[below]], lower[part[above]] + 1])
    return np.concatenate(rows or [row]), np.concatenate(leaves or [part])


def _by_leaf(places: DataFrame, cuts: np.ndarray) -> DataFrame:
    """``places`` once for each ``leaf`` within their ``reach``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, leaf = _leaves(cuts, batch[_AXES].to_numpy(float), batch["reach"].to_numpy(float))
            yield batch.iloc[row].assign(leaf=leaf)

    return places.mapInPandas(find, places.withColumn("leaf", F.lit(0)).schema)


def _bounded(designs: DataFrame, wells: DataFrame, k: int) -> DataFrame:
    """Designs with ``reach``, the distance within which their own leaf has ``k`` wells beside their own."""

    def bound(designs: pd.DataFrame, wells: pd.DataFrame) -> pd.DataFrame:
        at, near = designs[_AXES].to_numpy(float), wells[_AXES].to_numpy(float)
        reach = np.full(len(at), np.inf)
        if len(near) > k:  # one of the nearest may be the design's own well
            for start in range(0, len(at), 256):
                squares = sum((at[start : start + 256, None, i] - near[:, i]) ** 2 for i in range(len(_AXES)))
                reach[start : start + 256] = np.sqrt(np.partition(squares, k, axis=1)[:, k]) * (1 + 1e-9)
        return designs.assign(reach=reach)[["design_id", "own", *_AXES, "reach"]]

    # Designs that crowd in one leaf are dealt to several groups, which all get its wells.
    groups = designs.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("groups"))
    dealt = designs.join(F.broadcast(groups), "leaf").withColumn("group", F.pmod(F.xxhash64("design_id", "own", *_AXES), "groups"))
    copies = wells.join(F.broadcast(groups), "leaf").select("leaf", *_AXES, F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    met = dealt.groupBy("leaf", "group").cogroup(copies.groupBy("leaf", "group"))
    return met.applyInPandas(bound, designs.select("design_id", "own", *_AXES, "reach").schema)


def analogue_wells(designs: DataFrame, landing: DataFrame, k: int = ANALOGUES) -> DataFrame:
    """The ``k`` delivered wells nearest to each design, never its own, with distance and first-day rate.

    Designs and wells that lack one of the measures are left out; equal
    distances go to the smaller ``well_id``.
    """
    wells = _all_present(delivered_wells(landing).select("well_id", "initial_production_day1", *_scaled()))
    # Of wells with the same measures, a design can only choose the first k beside its own.
    same = F.row_number().over(Window.partitionBy(*_AXES).orderBy("well_id"))
    wells = stored(wells.withColumn("same", same).where(F.col("same") <= k + 1).drop("same"), "delivered_wells")

    every = max(EVERY, -(-wells.count() // SAMPLE))
    sample = wells.where(F.pmod(F.xxhash64("well_id"), F.lit(every)) == 0).select(*_AXES).toPandas()
    cuts = _borders(sample.to_numpy(float))
    wells = _by_leaf(wells.withColumn("reach", F.lit(0.0)), cuts).drop("reach")

    places = _all_present(designs.select("design_id", F.col("well_id").alias("own"), *_scaled(), F.lit(0.0).alias("reach")))
    visits = _by_leaf(_bounded(_by_leaf(places, cuts), wells, k), cuts).withColumnsRenamed({a: f"d{a}" for a in _AXES})
    distance = F.sqrt(reduce(add, [(F.col(f"d{a}") - F.col(a)) * (F.col(f"d{a}") - F.col(a)) for a in _AXES]))
    # Merged, because a broadcast would pass all wells through the driver.
    near = visits.join(wells.hint("merge"), "leaf").where((distance <= F.col("reach")) & ~F.col("own").eqNullSafe(F.col("well_id")))
    rank = F.row_number().over(Window.partitionBy("design_id").orderBy("distance", "well_id"))
    ranked = near.select("design_id", "well_id", distance.alias("distance"), "initial_production_day1").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("design_id", "rank", "well_id", "distance", "initial_production_day1")
