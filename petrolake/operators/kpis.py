"""Productivity index, rankings and per-label summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions import kpi, quality
from petrolake.functions.numeric import is_true

TOP_COLUMNS = ["well_id", "well_name", "productivity_index", "initial_production_day1"]
DEFAULT_TOP_K = 5
EXCEPTIONAL_ABOVE = 100.0
# Quantiles of the productivity-index distribution report.
PI_QUANTILES = (0.5, 0.9, 0.99)
# Sketch accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def add_productivity_index(df: DataFrame, scale: float = kpi.PI_SCALE) -> DataFrame:
    """Append ``productivity_index = rate / pressure * scale`` (see :func:`kpi.productivity_index`)."""
    return df.withColumn("productivity_index", kpi.productivity_index(scale=scale))


def to_silver(df: DataFrame, healthy: str = kpi.HEALTHY_LABEL) -> DataFrame:
    """Silver rows of landing or bronze rows: both rules, flag and index.

    Processing time is added by the silver job, not here, so the result is
    deterministic.
    """
    return (
        df.where(quality.keep_silver())
        .withColumn("is_anomalous", kpi.is_anomalous("failure_type", healthy))
        .withColumn("productivity_index", kpi.productivity_index())
    )


def top_wells(
    silver: DataFrame,
    k: int = DEFAULT_TOP_K,
    key: str = "well_id",
    columns: list[str] | None = None,
) -> DataFrame:
    """The ``k`` rows with the highest index; NULL index last, ties to the smaller key.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own top ``k`` and one task merges them, so there is no
    full sort and no shuffle of the input.
    """
    cols = columns or TOP_COLUMNS
    return silver.orderBy(
        F.col("productivity_index").desc_nulls_last(), F.col(key).asc_nulls_last()
    ).limit(k).select(*cols)


def top_wells_report(top: DataFrame, digits: int = 2) -> DataFrame:
    """``well_name`` and ``PI`` (index rounded half up), highest unrounded index first."""
    ordered = top.orderBy(F.col("productivity_index").desc_nulls_last(), F.col("well_id").asc_nulls_last())
    return ordered.select("well_name", F.round("productivity_index", digits).alias("PI"))


def exceptional_wells(top: DataFrame, threshold: float = EXCEPTIONAL_ABOVE) -> DataFrame:
    """Rows whose unrounded index is strictly above ``threshold``."""
    return top.where(is_true(F.col("productivity_index") > F.lit(threshold)))


def field_health_summary(silver: DataFrame, by: str = "failure_type") -> DataFrame:
    """Per label: ``total_wells`` (non-NULL ids, repeats counted) and ``avg_pi``.

    Partial aggregation folds each task's rows to one row per label before
    the shuffle, so a dominant label costs nothing extra.
    """
    return silver.groupBy(by).agg(
        F.count("well_id").alias("total_wells"),
        F.avg("productivity_index").alias("avg_pi"),
    )


def pi_percentiles(
    silver: DataFrame,
    by: str = "failure_type",
    quantiles: tuple[float, ...] = PI_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate index quantiles per label with an exact count ``n``.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so memory does not grow with the group.
    """
    valued = silver.where(F.col("productivity_index").isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    qs = F.percentile_approx("productivity_index", list(quantiles), accuracy).alias("_q")
    agg = valued.groupBy(by).agg(F.count(F.lit(1)).alias("n"), qs)
    return agg.select(by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
