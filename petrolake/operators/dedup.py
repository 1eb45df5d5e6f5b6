"""De-duplication: exact repeats, latest row per key, first copy per key.

All three are aggregations with a partial (map-side) step, so a key holding
a large share of the rows is folded inside each task before the shuffle
instead of being collected whole into one task, as a window with
``row_number`` would.  ``distinct`` runs as a hash aggregation; picking a row
by ``max_by``/``min_by`` carries a struct buffer and runs sort-based, which
spills gracefully.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    Spark groups NULL with NULL and NaN with NaN, and compares text exactly.
    """
    return df.distinct()


def _pick(df: DataFrame, key: str | list[str], order: Column, pick_max: bool, where: Column | None) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    src = df if where is None else df.where(where)
    row = F.struct(*[F.col(c) for c in rest])
    chooser = F.max_by if pick_max else F.min_by
    picked = src.groupBy(*keys).agg(chooser(row, order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def latest_per_key(
    df: DataFrame, key: str | list[str], order_by: list[str], skip_null_keys: bool = True
) -> DataFrame:
    """For each key the row with the greatest ``order_by`` tuple.

    Ties on the whole tuple keep any one of the tied rows.  Where the tuple
    holds all columns but the keys, it is the row, which then travels once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    where = None
    if skip_null_keys:
        where = F.lit(True)
        for k in keys:
            where = where & F.col(k).isNotNull()
    order = F.struct(*[F.col(c) for c in order_by])
    if set(df.columns) == {*keys, *order_by}:
        return df.where(F.lit(True) if where is None else where).groupBy(*keys).agg(F.max(order).alias("_row")).select(*keys, "_row.*").select(*df.columns)
    return _pick(df, keys, order, True, where)


def first_copy_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """For each key the copy with the smallest ``order_by`` value (ties: any)."""
    return _pick(df, key, F.col(order_by), False, None)
