-- DuckDB reference for the pump_downtime query.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
),
moments AS (
  SELECT well_id, read_at, max(stroke_rate_spm) = 0 AS stopped
  FROM first
  WHERE stroke_rate_spm >= 0 AND NOT isnan(stroke_rate_spm)
  GROUP BY well_id, read_at
),
numbered AS (
  SELECT *,
         lead(read_at) OVER (PARTITION BY well_id ORDER BY read_at) AS next_at,
         count(*) FILTER (WHERE NOT stopped) OVER (PARTITION BY well_id ORDER BY read_at) AS restarts
  FROM moments
)
SELECT well_id, min(read_at) AS stopped_at,
       arg_max_null(next_at, read_at) AS restarted_at,
       count(*) AS moments,
       (epoch_us(arg_max_null(next_at, read_at)) - epoch_us(min(read_at))) // 1000000 AS downtime_seconds
FROM numbered
WHERE stopped
GROUP BY well_id, restarts
