-- DuckDB reference for the exceptional_wells query.
WITH silver AS (
  SELECT *,
         coalesce(failure_type <> 'NONE', false) AS is_anomalous,
         CASE WHEN isnan(initial_production_day1) OR isnan(reservoir_pressure) OR reservoir_pressure = 0
              THEN NULL ELSE initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
),
top AS (
  SELECT well_id, well_name, productivity_index, initial_production_day1
  FROM silver
  ORDER BY productivity_index DESC NULLS LAST, well_id ASC NULLS LAST
  LIMIT 5
)
SELECT * FROM top WHERE productivity_index > 100
