WITH staged AS (
  SELECT *, CAST(trunc(lateral_length / nullif(stage_spacing, 0)) AS BIGINT) AS stages
  FROM completion_designs
  WHERE NOT isnan(lateral_length) AND NOT isnan(stage_spacing) AND efficiency BETWEEN 0 AND 1
),
results AS (
  SELECT design_id, well_id, proppant_per_stage * stages AS total_proppant, fluid_per_stage * stages AS total_fluid,
         permeability * 50 * (tvd_depth * 14e-2 - 50) * stages * ln(1 + nullif(greatest(proppant_per_stage * stages / nullif(lateral_length, 0), -1), -1)) / 1000
           * efficiency AS initial_production_day1
  FROM staged
),
usable AS (
  SELECT * FROM results
  WHERE total_proppant > 0 AND total_fluid > 0 AND initial_production_day1 > 0
    AND NOT isnan(total_proppant) AND NOT isnan(total_fluid) AND NOT isnan(initial_production_day1)
)
SELECT design_id, well_id, initial_production_day1, total_proppant, total_fluid
FROM usable a
WHERE NOT EXISTS (
  FROM usable b
  WHERE b.initial_production_day1 >= a.initial_production_day1 AND b.total_proppant <= a.total_proppant AND b.total_fluid <= a.total_fluid
    AND (b.initial_production_day1 > a.initial_production_day1 OR b.total_proppant < a.total_proppant OR b.total_fluid < a.total_fluid)
)
