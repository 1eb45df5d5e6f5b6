-- DuckDB reference for the analogue_wells query: every design against every delivered well.
WITH silver AS (
  SELECT well_id, landed_at,
         CASE WHEN NOT isnan(porosity) THEN porosity END AS porosity,
         CASE WHEN NOT isnan(tvd_depth) THEN tvd_depth END AS tvd_depth,
         CASE WHEN NOT isnan(lateral_length) THEN lateral_length END AS lateral_length,
         CASE WHEN NOT isnan(proppant_per_stage) THEN proppant_per_stage END AS proppant_per_stage,
         CASE WHEN NOT isnan(initial_production_day1) THEN initial_production_day1 END AS rate
  FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure) AND well_id IS NOT NULL
),
wells AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY landed_at DESC, porosity DESC, tvd_depth DESC NULLS LAST,
    lateral_length DESC NULLS LAST, proppant_per_stage DESC NULLS LAST, rate DESC NULLS LAST) = 1
),
pairs AS (
  SELECT d.design_id, w.well_id, w.rate,
         sqrt((d.porosity / 3e-2 - w.porosity / 3e-2) ** 2 + (d.tvd_depth / 300 - w.tvd_depth / 300) ** 2
            + (d.lateral_length / 500 - w.lateral_length / 500) ** 2
            + (d.proppant_per_stage / 50 - w.proppant_per_stage / 50) ** 2) AS distance
  FROM completion_designs d JOIN wells w ON d.well_id IS DISTINCT FROM w.well_id
)
SELECT design_id, row_number() OVER (PARTITION BY design_id ORDER BY distance, well_id)::INTEGER AS rank,
       well_id, distance, rate AS initial_production_day1
FROM pairs WHERE distance IS NOT NULL AND NOT isnan(distance)
QUALIFY rank <= 5
