"""Low, middle and high first-day rates of completion designs."""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.functions import engineering as E

#: Standard deviation of the log of permeability around the porosity relation.
LOG_PERM_SD = 0.5
#: Completion efficiency: mean and standard deviation of a normal distribution cut off at the bounds.
EFFICIENCY = NormalDist(0.8, 0.15)
EFFICIENCY_BOUNDS = (0.3, 1.0)


@lru_cache(maxsize=None)
def uncertainty_quantile(share: float, steps: int = 2000) -> float:
    """Quantile of permeability's random factor times efficiency.

    The chance of a product up to ``x`` is averaged over equally likely
    efficiencies, and ``x`` is found by bisection.
    """
    low, high = map(EFFICIENCY.cdf, EFFICIENCY_BOUNDS)
    efficiencies = [EFFICIENCY.inv_cdf(low + (high - low) * (k + 0.5) / steps) for k in range(steps)]
    log_perm = NormalDist(0, LOG_PERM_SD)
    below, above = -10.0, 10.0
    for _ in range(50):
        middle = (below + above) / 2
        if np.mean([log_perm.cdf(middle - x) for x in np.log(efficiencies)]) < share:
            below = middle
        else:
            above = middle
    return float(np.exp(below))


def rate_range(designs: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile of each design's first-day rate.

    The rate is proportional to the two uncertain factors, so its percentiles
    are the certain part times percentiles that all designs share; where the
    certain part is negative, low and high change places.
    """
    stages = E.stage_count()
    conductivity = E.conductivity_factor(E.proppant_intensity(stages=stages))
    certain = E.initial_rate(E.permeability_estimate(), E.pressure_from_depth(), stages, conductivity, F.lit(1.0))
    low, middle, high = map(uncertainty_quantile, (0.1, 0.5, 0.9))
    rate = F.col("certain")
    return designs.select("design_id", "well_id", certain.alias("certain")).select(
        "design_id",
        "well_id",
        (rate * F.when(rate < 0, high).otherwise(low)).alias("rate_p10"),
        (rate * middle).alias("rate_p50"),
        (rate * F.when(rate < 0, low).otherwise(high)).alias("rate_p90"),
    )
