-- DuckDB reference for the telemetry_quarantine query.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
)
SELECT * FROM first
WHERE NOT coalesce(pressure_bar > 0 AND NOT isnan(pressure_bar), false)
