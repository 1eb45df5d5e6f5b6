WITH counted AS (
  SELECT * FROM well_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1
),
gaps AS (
  SELECT well_id, read_at, lead(read_at) OVER (PARTITION BY well_id ORDER BY read_at) AS next_at
  FROM counted
  WHERE epoch_us(arrived_at) - epoch_us(read_at) <= 86400000000
),
clock AS (SELECT max(arrived_at) AS now_at FROM well_readings)
SELECT well_id, read_at AS silent_since, next_at AS resumed_at, (epoch_us(next_at) - epoch_us(read_at)) // 1000000 AS silence_seconds
FROM gaps, clock
WHERE epoch_us(coalesce(next_at, now_at)) - epoch_us(read_at) > 604800000000
