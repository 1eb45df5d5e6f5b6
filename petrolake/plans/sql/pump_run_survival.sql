WITH counted AS (
  SELECT * FROM well_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1
),
moments AS (
  SELECT well_id, read_at, max(stroke_rate_spm) > 0 AS pumping
  FROM counted
  WHERE stroke_rate_spm >= 0 AND NOT isnan(stroke_rate_spm)
  GROUP BY well_id, read_at
),
numbered AS (
  SELECT *, lead(read_at) OVER (PARTITION BY well_id ORDER BY read_at) AS next_at,
         count(*) FILTER (WHERE NOT pumping) OVER (PARTITION BY well_id ORDER BY read_at) AS stops
  FROM moments
),
runs AS (
  SELECT (epoch_us(coalesce(arg_max_null(next_at, read_at), max(read_at))) - epoch_us(min(read_at))) // 86400000000 AS run_days,
         arg_max_null(next_at, read_at) IS NOT NULL AS finished
  FROM numbered WHERE pumping GROUP BY well_id, stops
),
lengths AS (SELECT run_days, count(*) AS n, count(*) FILTER (WHERE finished) AS ended FROM runs GROUP BY run_days),
risks AS (SELECT run_days, ended, sum(n) OVER (ORDER BY run_days DESC) AS at_risk FROM lengths)
SELECT run_days, at_risk::BIGINT AS at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY run_days) AS survival
FROM risks WHERE ended > 0
