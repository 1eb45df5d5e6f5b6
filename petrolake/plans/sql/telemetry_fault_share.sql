-- DuckDB reference for the telemetry_fault_share query.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
)
SELECT well_id,
       CAST(read_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE NOT coalesce(pressure_bar > 0 AND NOT isnan(pressure_bar), false)) AS BIGINT)
         AS fault_readings,
       count(*) FILTER (WHERE NOT coalesce(pressure_bar > 0 AND NOT isnan(pressure_bar), false)) / count(*)
         AS fault_share
FROM first
GROUP BY well_id, day
