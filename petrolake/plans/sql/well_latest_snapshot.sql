-- DuckDB reference for the well_latest_snapshot query.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY well_id ORDER BY landed_at DESC, landing_file DESC,
           well_name DESC NULLS LAST, porosity DESC NULLS LAST, permeability DESC NULLS LAST, tvd_depth DESC NULLS LAST, reservoir_pressure DESC NULLS LAST, lateral_length DESC NULLS LAST, stage_count DESC NULLS LAST, proppant_per_stage DESC NULLS LAST, fluid_per_stage DESC NULLS LAST, proppant_intensity DESC NULLS LAST, initial_production_day1 DESC NULLS LAST, cum_oil_3m DESC NULLS LAST, failure_type DESC NULLS LAST) AS rn
  FROM well_landing
  WHERE well_id IS NOT NULL
) WHERE rn = 1
