WITH silver AS (
  SELECT * FROM (
    SELECT * FROM well_readings
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY arrived_at) = 1
  )
  WHERE pressure_bar > 0 AND NOT isnan(pressure_bar)
)
SELECT CAST(read_at AS DATE) AS day, count(*) AS readings, count(DISTINCT well_id) AS wells,
       count(DISTINCT well_id) FILTER (WHERE stroke_rate_spm > 0 AND NOT isnan(stroke_rate_spm)) AS pumping_wells,
       avg(pressure_bar) AS avg_pressure_bar,
       avg(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS avg_temperature_c,
       avg(stroke_rate_spm) FILTER (WHERE NOT isnan(stroke_rate_spm)) AS avg_stroke_rate_spm
FROM silver GROUP BY day
