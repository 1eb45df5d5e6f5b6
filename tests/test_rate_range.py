"""Percentiles of the uncertain first-day rate."""

from __future__ import annotations

import numpy as np

from petrolake.operators import rate_range
from petrolake.schemas import DESIGN_SCHEMA


def test_quantiles_match_a_simulation():
    draw = np.random.default_rng(1)
    efficiency = draw.normal(0.8, 0.15, 2_000_000)
    efficiency = efficiency[(efficiency >= 0.3) & (efficiency <= 1.0)]
    factor = np.exp(draw.normal(0, 0.5, len(efficiency))) * efficiency
    for share in (0.1, 0.5, 0.9):
        assert abs(rate_range.uncertainty_quantile(share) / np.quantile(factor, share) - 1) < 0.01


def test_range_is_ordered_and_null_without_inputs(spark):
    def design(design_id, **values):
        usual = dict(porosity=0.12, tvd_depth=2900.0, lateral_length=2500.0, stage_spacing=75.0, proppant_per_stage=200.0)
        row = usual | {"design_id": design_id, "well_id": "w"} | values
        return tuple(row.get(f) for f in DESIGN_SCHEMA.fieldNames())

    designs = [design(1), design(2, tvd_depth=100.0), design(3, stage_spacing=0.0), design(4, porosity=float("nan")), design(5, tvd_depth=None)]
    rows = {r["design_id"]: r[2:] for r in rate_range.rate_range(spark.createDataFrame(designs, DESIGN_SCHEMA)).collect()}
    certain = np.exp(25 * 0.12 - 3) * 50 * (2900 * 0.14 - 50) * 33 * np.log(1 + 200 * 33 / 2500) / 1000
    assert np.allclose(rows[1], [certain * rate_range.uncertainty_quantile(q) for q in (0.1, 0.5, 0.9)])
    assert rows[2][0] < rows[2][1] < rows[2][2] < 0
    assert rows[3] == rows[4] == rows[5] == (None, None, None)
