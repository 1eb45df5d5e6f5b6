-- DuckDB reference for the silver_upsert query.
WITH silver AS (
  SELECT *,
         coalesce(failure_type <> 'NONE', false) AS is_anomalous,
         CASE WHEN isnan(initial_production_day1) OR isnan(reservoir_pressure) OR reservoir_pressure = 0
              THEN NULL ELSE initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY landed_at DESC,
           well_name DESC NULLS LAST, porosity DESC NULLS LAST, permeability DESC NULLS LAST, tvd_depth DESC NULLS LAST, reservoir_pressure DESC NULLS LAST, lateral_length DESC NULLS LAST, stage_count DESC NULLS LAST, proppant_per_stage DESC NULLS LAST, fluid_per_stage DESC NULLS LAST, proppant_intensity DESC NULLS LAST, initial_production_day1 DESC NULLS LAST, cum_oil_3m DESC NULLS LAST, failure_type DESC NULLS LAST, landing_file DESC, is_anomalous DESC NULLS LAST, productivity_index DESC NULLS LAST) AS rn
  FROM silver
  WHERE well_id IS NOT NULL
) WHERE rn = 1
