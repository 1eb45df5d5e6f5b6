-- DuckDB reference for the deferred_production query.
WITH first AS (
  SELECT * FROM well_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1
),
moments AS (
  SELECT well_id, read_at, max(stroke_rate_spm) AS rate
  FROM first
  WHERE stroke_rate_spm >= 0 AND NOT isnan(stroke_rate_spm)
  GROUP BY well_id, read_at
),
spans AS (
  SELECT well_id, rate, epoch_us(read_at) AS a,
         epoch_us(lead(read_at) OVER (PARTITION BY well_id ORDER BY read_at)) AS b
  FROM moments
),
months AS (
  SELECT m::DATE AS month, epoch_us(m) AS a, epoch_us(m + INTERVAL 1 MONTH) AS b
  FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 MONTH)) AS m)
),
downtime AS (
  SELECT well_id, month, months.b AS month_end, sum(least(spans.b, months.b) - greatest(spans.a, months.a)) // 1000000 AS seconds
  FROM spans JOIN months ON spans.a < months.b AND spans.b > months.a
  WHERE rate = 0 AND spans.b > spans.a
  GROUP BY ALL
),
deliveries AS (
  SELECT well_id, landed_at, CASE WHEN isnan(initial_production_day1) THEN NULL ELSE initial_production_day1 END AS rate
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
)
SELECT d.well_id, d.month, d.seconds::BIGINT AS downtime_seconds, l.rate AS initial_production_day1,
       l.rate * d.seconds::DOUBLE / 86400 AS deferred_oil
FROM downtime d LEFT JOIN deliveries l ON l.well_id = d.well_id AND epoch_us(l.landed_at) < d.month_end
QUALIFY row_number() OVER (PARTITION BY d.well_id, d.month ORDER BY l.landed_at DESC NULLS LAST, l.rate DESC NULLS LAST) = 1
