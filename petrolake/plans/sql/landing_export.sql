-- DuckDB reference for the landing_export query.
SELECT * REPLACE (
  CASE WHEN isnan(porosity) THEN NULL ELSE porosity END AS porosity,
  CASE WHEN isnan(permeability) THEN NULL ELSE permeability END AS permeability,
  CASE WHEN isnan(tvd_depth) THEN NULL ELSE tvd_depth END AS tvd_depth,
  CASE WHEN isnan(reservoir_pressure) THEN NULL ELSE reservoir_pressure END AS reservoir_pressure,
  CASE WHEN isnan(lateral_length) THEN NULL ELSE lateral_length END AS lateral_length,
  CASE WHEN isnan(proppant_per_stage) THEN NULL ELSE proppant_per_stage END AS proppant_per_stage,
  CASE WHEN isnan(fluid_per_stage) THEN NULL ELSE fluid_per_stage END AS fluid_per_stage,
  CASE WHEN isnan(proppant_intensity) THEN NULL ELSE proppant_intensity END AS proppant_intensity,
  CASE WHEN isnan(initial_production_day1) THEN NULL ELSE initial_production_day1 END AS initial_production_day1,
  CASE WHEN isnan(cum_oil_3m) THEN NULL ELSE cum_oil_3m END AS cum_oil_3m
)
FROM well_landing
