-- DuckDB reference for the field_health_summary query.
WITH silver AS (
  SELECT *,
         coalesce(failure_type <> 'NONE', false) AS is_anomalous,
         CASE WHEN isnan(initial_production_day1) OR isnan(reservoir_pressure) OR reservoir_pressure = 0
              THEN NULL ELSE initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
)
SELECT failure_type, count(well_id) AS total_wells, avg(productivity_index) AS avg_pi
FROM silver
GROUP BY failure_type
