-- DuckDB reference for the conductivity_factor query.
WITH c AS (
  SELECT *,
         CASE WHEN isnan(permeability) THEN NULL ELSE permeability END AS k_in,
         CASE WHEN isnan(tvd_depth) THEN NULL ELSE tvd_depth END AS z_in,
         CASE WHEN isnan(lateral_length) THEN NULL ELSE lateral_length END AS len_in,
         CASE WHEN isnan(stage_spacing) THEN NULL ELSE stage_spacing END AS sp_in,
         CASE WHEN isnan(proppant_per_stage) THEN NULL ELSE proppant_per_stage END AS pp_in,
         CASE WHEN isnan(efficiency) THEN NULL ELSE efficiency END AS eff_in
  FROM completion_designs
),
s AS (
  SELECT *, z_in * 14e-2 AS reservoir_pressure,
         CAST(trunc(len_in / nullif(sp_in, 0)) AS BIGINT) AS stage_count
  FROM c
),
i AS (SELECT *, pp_in * stage_count / nullif(len_in, 0) AS proppant_intensity FROM s),
g AS (SELECT *, CASE WHEN proppant_intensity > -1 THEN ln(1 + proppant_intensity) END AS conductivity_factor FROM i),
r AS (
  SELECT *, k_in * 50 * (reservoir_pressure - 50) * stage_count * conductivity_factor / 1000 * eff_in
            AS initial_production_day1
  FROM g
),
o AS (
  SELECT *, initial_production_day1 / 6e-1 * (1 - pow(1 + 6e-1 * 90, -5e-1)) * 30 AS cum_oil_raw,
         coalesce(pp_in > 350 AND k_in < 5e-2, false) AS screenout
  FROM r
),
f AS (
  SELECT *, CASE WHEN screenout THEN cum_oil_raw * 1e-1 ELSE cum_oil_raw END AS cum_oil_3m,
         CASE WHEN screenout THEN 'SCREENOUT' ELSE 'NONE' END AS failure_type
  FROM o
)
SELECT design_id, well_id, revision, porosity, perm_residual, permeability, tvd_depth, lateral_length, stage_spacing, proppant_per_stage, fluid_per_stage, efficiency, designed_at, stage_count, proppant_intensity, conductivity_factor FROM f
