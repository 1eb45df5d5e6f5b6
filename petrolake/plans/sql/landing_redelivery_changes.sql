-- DuckDB reference for the landing_redelivery_changes query.
WITH deliveries AS (
  SELECT well_id, landed_at,
         max(well_name) AS well_name,
         max(porosity) FILTER (WHERE NOT isnan(porosity)) AS porosity,
         max(permeability) FILTER (WHERE NOT isnan(permeability)) AS permeability,
         max(tvd_depth) FILTER (WHERE NOT isnan(tvd_depth)) AS tvd_depth,
         max(reservoir_pressure) FILTER (WHERE NOT isnan(reservoir_pressure)) AS reservoir_pressure,
         max(lateral_length) FILTER (WHERE NOT isnan(lateral_length)) AS lateral_length,
         max(stage_count) AS stage_count,
         max(proppant_per_stage) FILTER (WHERE NOT isnan(proppant_per_stage)) AS proppant_per_stage,
         max(fluid_per_stage) FILTER (WHERE NOT isnan(fluid_per_stage)) AS fluid_per_stage,
         max(proppant_intensity) FILTER (WHERE NOT isnan(proppant_intensity)) AS proppant_intensity,
         max(initial_production_day1) FILTER (WHERE NOT isnan(initial_production_day1)) AS initial_production_day1,
         max(cum_oil_3m) FILTER (WHERE NOT isnan(cum_oil_3m)) AS cum_oil_3m,
         max(failure_type) AS failure_type
  FROM well_landing
  WHERE well_id IS NOT NULL
  GROUP BY well_id, landed_at
),
compared AS (
  SELECT well_id, landed_at, lag(landed_at) OVER w AS previous_landed_at,
         list_filter([
           CASE WHEN well_name IS DISTINCT FROM lag(well_name) OVER w THEN 'well_name' END,
           CASE WHEN porosity IS DISTINCT FROM lag(porosity) OVER w THEN 'porosity' END,
           CASE WHEN permeability IS DISTINCT FROM lag(permeability) OVER w THEN 'permeability' END,
           CASE WHEN tvd_depth IS DISTINCT FROM lag(tvd_depth) OVER w THEN 'tvd_depth' END,
           CASE WHEN reservoir_pressure IS DISTINCT FROM lag(reservoir_pressure) OVER w THEN 'reservoir_pressure' END,
           CASE WHEN lateral_length IS DISTINCT FROM lag(lateral_length) OVER w THEN 'lateral_length' END,
           CASE WHEN stage_count IS DISTINCT FROM lag(stage_count) OVER w THEN 'stage_count' END,
           CASE WHEN proppant_per_stage IS DISTINCT FROM lag(proppant_per_stage) OVER w THEN 'proppant_per_stage' END,
           CASE WHEN fluid_per_stage IS DISTINCT FROM lag(fluid_per_stage) OVER w THEN 'fluid_per_stage' END,
           CASE WHEN proppant_intensity IS DISTINCT FROM lag(proppant_intensity) OVER w THEN 'proppant_intensity' END,
           CASE WHEN initial_production_day1 IS DISTINCT FROM lag(initial_production_day1) OVER w THEN 'initial_production_day1' END,
           CASE WHEN cum_oil_3m IS DISTINCT FROM lag(cum_oil_3m) OVER w THEN 'cum_oil_3m' END,
           CASE WHEN failure_type IS DISTINCT FROM lag(failure_type) OVER w THEN 'failure_type' END
         ], lambda x: x IS NOT NULL) AS changed_columns
  FROM deliveries
  WINDOW w AS (PARTITION BY well_id ORDER BY landed_at)
)
SELECT * FROM compared WHERE previous_landed_at IS NOT NULL AND len(changed_columns) > 0
