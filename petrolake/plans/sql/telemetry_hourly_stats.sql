-- DuckDB reference for the telemetry_hourly_stats query.
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
)
SELECT well_id,
       to_timestamp((epoch_us(read_at) // 3600000000) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN pressure_bar > 0 AND NOT isnan(pressure_bar) THEN pressure_bar END) AS avg_pressure_bar,
       avg(CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END) AS avg_temperature_c,
       avg(CASE WHEN isnan(stroke_rate_spm) THEN NULL ELSE stroke_rate_spm END) AS avg_stroke_rate_spm
FROM first
WHERE NOT (epoch_us(arrived_at) - epoch_us(read_at) > 86400000000)
GROUP BY well_id, window_start
