-- DuckDB reference for the delivery_withdrawal query.
WITH withdrawn AS (
  SELECT DISTINCT landing_file FROM well_landing
  WHERE landed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
),
silver AS (
  SELECT *,
         coalesce(failure_type <> 'NONE', false) AS is_anomalous,
         CASE WHEN isnan(initial_production_day1) THEN NULL
              ELSE initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
    AND well_id IS NOT NULL AND landing_file NOT IN (SELECT landing_file FROM withdrawn)
)
SELECT * FROM silver
QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY landed_at DESC,
  well_name DESC NULLS LAST, porosity DESC NULLS LAST, permeability DESC NULLS LAST, tvd_depth DESC NULLS LAST,
  reservoir_pressure DESC NULLS LAST, lateral_length DESC NULLS LAST, stage_count DESC NULLS LAST,
  proppant_per_stage DESC NULLS LAST, fluid_per_stage DESC NULLS LAST, proppant_intensity DESC NULLS LAST,
  initial_production_day1 DESC NULLS LAST, cum_oil_3m DESC NULLS LAST, failure_type DESC NULLS LAST,
  landing_file DESC) = 1
