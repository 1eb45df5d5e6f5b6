-- DuckDB reference for the drawdown_productivity query.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) AS rn
    FROM well_readings
  ) WHERE rn = 1
),
flowing AS (
  SELECT well_id, CAST(read_at AT TIME ZONE 'UTC' AS DATE) AS day, avg(pressure_bar) AS flowing_pressure
  FROM first
  WHERE pressure_bar > 0 AND NOT isnan(pressure_bar)
  GROUP BY ALL
),
valid AS (
  SELECT well_id, landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day, reservoir_pressure,
         CASE WHEN NOT isnan(initial_production_day1) THEN initial_production_day1 END AS rate
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
),
matched AS (
  SELECT f.*, v.reservoir_pressure, v.rate,
         row_number() OVER (PARTITION BY f.well_id, f.day
                            ORDER BY v.landed_at DESC NULLS LAST, v.rate DESC NULLS LAST, v.reservoir_pressure DESC) AS rn
  FROM flowing f LEFT JOIN valid v ON f.well_id = v.well_id AND v.landed_day <= f.day
)
SELECT well_id, day, flowing_pressure, reservoir_pressure, rate AS initial_production_day1,
       CASE WHEN reservoir_pressure - flowing_pressure > 0 THEN rate / (reservoir_pressure - flowing_pressure) END
         AS productivity_index
FROM matched
WHERE rn = 1
