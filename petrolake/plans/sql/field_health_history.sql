WITH silver AS (
  SELECT well_id, landed_at, CAST(landed_at AS DATE) AS day, failure_type,
         CASE WHEN NOT isnan(initial_production_day1) THEN initial_production_day1 / reservoir_pressure * 100 END AS pi
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 0.45 AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure) AND well_id IS NOT NULL
),
last_of_day AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (PARTITION BY well_id, day ORDER BY landed_at DESC, pi DESC NULLS LAST, failure_type DESC NULLS LAST) = 1
),
standing AS (SELECT *, lead(day) OVER (PARTITION BY well_id ORDER BY day) AS until FROM last_of_day),
days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM well_landing)
SELECT d.day, failure_type, count(*) AS total_wells, avg(pi) AS avg_pi
FROM days d JOIN standing s ON s.day <= d.day AND d.day < coalesce(until, DATE '9999-01-01')
GROUP BY d.day, failure_type
