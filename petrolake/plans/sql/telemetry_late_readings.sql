-- DuckDB reference for the telemetry_late_readings query.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
)
SELECT reading_id, well_id, read_at, arrived_at,
       CAST(trunc((epoch_us(arrived_at) - epoch_us(read_at)) / 1e6) AS BIGINT) AS lag_seconds
FROM first
WHERE epoch_us(arrived_at) - epoch_us(read_at) > 86400000000
