-- DuckDB reference for the telemetry_latest_state query.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
)
SELECT well_id, reading_id, read_at, pressure_bar, temperature_c, stroke_rate_spm FROM (
  SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY read_at DESC, reading_id DESC) AS rn
  FROM first
) WHERE rn = 1
