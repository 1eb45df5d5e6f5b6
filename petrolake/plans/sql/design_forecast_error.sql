-- DuckDB reference for the design_forecast_error query.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY well_id ORDER BY revision DESC, designed_at DESC, design_id DESC) AS rn
    FROM completion_designs
    WHERE well_id IS NOT NULL
  ) WHERE rn = 1
),
c AS (
  SELECT *,
         CASE WHEN isnan(permeability) THEN NULL ELSE permeability END AS k_in,
         CASE WHEN isnan(tvd_depth) THEN NULL ELSE tvd_depth END AS z_in,
         CASE WHEN isnan(lateral_length) THEN NULL ELSE lateral_length END AS len_in,
         CASE WHEN isnan(stage_spacing) THEN NULL ELSE stage_spacing END AS sp_in,
         CASE WHEN isnan(proppant_per_stage) THEN NULL ELSE proppant_per_stage END AS pp_in,
         CASE WHEN isnan(efficiency) THEN NULL ELSE efficiency END AS eff_in
  FROM latest
),
s AS (
  SELECT *, z_in * 14e-2 AS reservoir_pressure,
         CAST(trunc(len_in / nullif(sp_in, 0)) AS BIGINT) AS stage_count
  FROM c
),
i AS (SELECT *, pp_in * stage_count / nullif(len_in, 0) AS proppant_intensity FROM s),
g AS (SELECT *, CASE WHEN proppant_intensity > -1 THEN ln(1 + proppant_intensity) END AS conductivity_factor FROM i),
forecast AS (
  SELECT well_id, design_id, revision,
         k_in * 50 * (reservoir_pressure - 50) * stage_count * conductivity_factor / 1000 * eff_in
           AS forecast_initial_rate
  FROM g
),
silver AS (
  SELECT * FROM well_landing
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
    AND well_id IS NOT NULL
),
delivered AS (
  SELECT well_id,
         CASE WHEN isnan(initial_production_day1) THEN NULL ELSE initial_production_day1 END
           AS delivered_initial_rate
  FROM (
    SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY landed_at DESC, landing_file DESC,
             well_name DESC NULLS LAST, porosity DESC NULLS LAST, permeability DESC NULLS LAST,
             tvd_depth DESC NULLS LAST, reservoir_pressure DESC NULLS LAST, lateral_length DESC NULLS LAST,
             stage_count DESC NULLS LAST, proppant_per_stage DESC NULLS LAST, fluid_per_stage DESC NULLS LAST,
             proppant_intensity DESC NULLS LAST, initial_production_day1 DESC NULLS LAST,
             cum_oil_3m DESC NULLS LAST, failure_type DESC NULLS LAST) AS rn
    FROM silver
  ) WHERE rn = 1
)
SELECT f.well_id, f.design_id, f.revision, f.forecast_initial_rate, d.delivered_initial_rate,
       d.delivered_initial_rate / nullif(f.forecast_initial_rate, 0) AS rate_ratio,
       d.delivered_initial_rate - f.forecast_initial_rate AS rate_error
FROM forecast f JOIN delivered d ON f.well_id = d.well_id
