"""Pressure of a well over time: mergeable summaries and lasting levels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.timeparts import utc_day
from petrolake.operators.telemetry import PRESSURE_COLUMNS, first_copies, pressure_valid

#: Size of the quantile sketches; ranks are then right within about 0.3%.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
#: Days that a level lasts at least.
SHORTEST_LEVEL = 3
#: Weight of one more level against a closer fit.
LEVEL_WEIGHT = 5.0
#: Daily means that are searched for levels together.
DAYS_AT_ONCE = 200_000


def _valid_by_day(readings: DataFrame) -> DataFrame:
    counted = first_copies(readings.select(*PRESSURE_COLUMNS)).where(pressure_valid())
    return counted.select("well_id", utc_day("read_at").alias("day"), "pressure_bar")


def pressure_summaries(readings: DataFrame) -> DataFrame:
    """One quantile sketch a well and UTC day: ``well_id``, ``day``, ``n`` and ``sketch``.

    Sketches are built inside each task and merged, so a busy well costs no
    more than others.  Store them to answer questions about any period.
    """
    sketch = F.kll_sketch_agg_double("pressure_bar", F.lit(SKETCH_SIZE))
    return _valid_by_day(readings).groupBy("well_id", "day").agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def pressure_quantiles(summaries: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """Count and quantiles of each well and period, from summaries alone.

    ``period`` names the period of a ``day``; days for which it is NULL are left out.
    """
    merged = summaries.withColumn("_period", period).where("_period IS NOT NULL").groupBy("well_id", "_period")
    whole = merged.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(p) for p, q in QUANTILES.items()]
    return whole.select("well_id", F.col("_period").alias(name), "n", *quantiles)


def _level_starts(series: np.ndarray) -> np.ndarray:
    """Where the levels of equally long series (rows) start, as a table of marks."""
    marks = np.zeros(series.shape, bool)
    marks[:, 0] = True
    n = series.shape[1]
    noise = np.mean(np.diff(series, axis=1) ** 2, axis=1) / 2 if n >= 2 * SHORTEST_LEVEL else np.zeros(len(series))
    noisy = np.flatnonzero(noise)
    if not len(noisy):
        return marks
    price, values = LEVEL_WEIGHT * noise[noisy, None] * np.log(n), series[noisy]
    shifted = values - values.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (shifted, shifted**2))
    close = 1e-12 * np.maximum(squares[:, -1:], price)
    total, levels, start = np.full(sums.shape, np.inf), np.zeros(sums.shape, int), np.zeros(sums.shape, int)
    total[:, 0] = 0.0
    each = np.arange(len(noisy))
    for end in range(SHORTEST_LEVEL, n + 1):
        at = slice(end - SHORTEST_LEVEL + 1)
        lengths = end - np.arange(n + 1)[at]
        so_far = total[:, at] + squares[:, end, None] - squares[:, at] - (sums[:, end, None] - sums[:, at]) ** 2 / lengths + price
        best = so_far <= so_far.min(axis=1, keepdims=True) + close
        start[:, end] = first = np.where(best, levels[:, at], n).argmin(axis=1)
        total[:, end], levels[:, end] = so_far[each, first], levels[each, first] + 1
    end = np.full(len(noisy), n)
    while end.any():
        end = start[each, end]
        marks[noisy, end] = True
    return marks


def level_starts(values: np.ndarray) -> list[int]:
    """Where the levels of a series start, the first one included.

    The levels make the squared distances from their means plus a price for each
    level as small as possible; the price grows with the noise between
    neighbouring values.  Ties go to fewer levels.
    """
    return np.flatnonzero(_level_starts(values[None])[0]).tolist()


def _changes(days: pd.DataFrame) -> pd.DataFrame:
    """Level changes of whole, equally long series, one after the other in ``days``."""
    n, values = int(days["n"].iloc[0]), days["pressure"].to_numpy()
    starts = np.flatnonzero(_level_starts(values.reshape(-1, n)))
    means = np.array([part.mean() for part in np.split(values, starts[1:])])
    later = np.flatnonzero(starts % n)
    return days.iloc[starts[later]][["well_id", "day"]].assign(level_before=means[later - 1], level_after=means[later])


def _whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in larger pieces that end with the last entry of a series."""
    held = []
    for batch in batches:
        held.append(batch)
        ends = np.flatnonzero(batch["entry"] == batch["n"])
        if len(ends) and sum(map(len, held)) >= DAYS_AT_ONCE:
            held[-1], rest = batch.iloc[: ends[-1] + 1], batch.iloc[ends[-1] + 1 :]
            yield pd.concat(held, ignore_index=True)
            held = [rest]
    if held:
        yield pd.concat(held, ignore_index=True)


def pressure_changes(readings: DataFrame) -> DataFrame:
    """Days on which a well's daily mean pressure moved to a new lasting level.

    Returns ``well_id``, ``day`` (the level's first), ``level_before`` and
    ``level_after``.  Only daily means reach the search, one row a well and day,
    and wells with equally many days are searched together.
    """

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for days in _whole_series(batches):
            for _, alike in days.groupby("n"):
                yield _changes(alike)

    daily = _valid_by_day(readings).groupBy("well_id", "day").agg(F.avg("pressure_bar").alias("pressure"))
    well = Window.partitionBy("well_id")
    series = daily.withColumns({"n": F.count(F.lit(1)).over(well), "entry": F.row_number().over(well.orderBy("day"))})
    in_order = series.where(F.col("n") >= 2 * SHORTEST_LEVEL).sortWithinPartitions("well_id", "day")
    return in_order.mapInPandas(changes, "well_id string, day date, level_before double, level_after double")
