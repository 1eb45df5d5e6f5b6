WITH silver AS (
  SELECT well_id, landed_at, failure_type, CASE WHEN NOT isnan(initial_production_day1) THEN initial_production_day1 END AS rate
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 0.45 AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure) AND well_id IS NOT NULL
),
wells AS (
  SELECT well_id, CAST(min(landed_at) OVER (PARTITION BY well_id) AS DATE) AS start, rate,
         CASE WHEN failure_type = 'SCREENOUT' THEN 1e-1 ELSE 1e0 END AS share
  FROM silver
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY landed_at DESC, rate DESC NULLS LAST, failure_type DESC NULLS LAST) = 1
),
flowing AS (SELECT * FROM wells WHERE rate > 0),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(start)), date_trunc('month', max(start)) + INTERVAL 12 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM flowing
),
spans AS (
  SELECT month, rate * share / 6e-1 * 30 AS scale, greatest(month - start, 0) AS since, CAST(month + INTERVAL 1 MONTH AS DATE) - start AS until
  FROM months JOIN flowing ON start < month + INTERVAL 1 MONTH
)
SELECT month, count(*) AS wells, sum(scale * (pow(1 + 6e-1 * since, -5e-1) - pow(1 + 6e-1 * until, -5e-1))) AS oil
FROM spans GROUP BY month
