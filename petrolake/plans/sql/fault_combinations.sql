WITH patterns AS (
  SELECT (well_id IS NULL)::INT + 2 * (well_name IS NULL)::INT + 4 * (NOT coalesce(porosity BETWEEN 0 AND 0.45, false))::INT
       + 8 * (permeability IS NULL OR isnan(permeability))::INT + 16 * (tvd_depth IS NULL OR isnan(tvd_depth))::INT
       + 32 * (NOT coalesce(reservoir_pressure > 0 AND NOT isnan(reservoir_pressure), false))::INT
       + 64 * (lateral_length IS NULL OR isnan(lateral_length))::INT + 128 * (stage_count IS NULL)::INT
       + 256 * (proppant_per_stage IS NULL OR isnan(proppant_per_stage))::INT + 512 * (fluid_per_stage IS NULL OR isnan(fluid_per_stage))::INT
       + 1024 * (proppant_intensity IS NULL OR isnan(proppant_intensity))::INT
       + 2048 * (initial_production_day1 IS NULL OR isnan(initial_production_day1))::INT
       + 4096 * (cum_oil_3m IS NULL OR isnan(cum_oil_3m))::INT + 8192 * (failure_type IS NULL)::INT AS pattern, count(*) AS n
  FROM well_landing GROUP BY pattern
),
names AS (
  SELECT unnest(['well_id', 'well_name', 'porosity', 'permeability', 'tvd_depth', 'reservoir_pressure', 'lateral_length', 'stage_count',
                 'proppant_per_stage', 'fluid_per_stage', 'proppant_intensity', 'initial_production_day1', 'cum_oil_3m', 'failure_type']) AS name,
         unnest(range(14)) AS k
),
total AS (SELECT sum(n) AS n FROM patterns),
alone AS (SELECT name, k, sum(p.n) / max(t.n) AS share FROM names, patterns p, total t WHERE p.pattern & (1 << k) > 0 GROUP BY name, k),
sets AS (
  SELECT s.range AS members, sum(p.n) AS found
  FROM range(16384) s JOIN patterns p ON p.pattern & s.range = s.range
  WHERE bit_count(s.range) >= 2 GROUP BY s.range
)
SELECT string_agg(name, ',' ORDER BY k) AS faulty_columns, max(found)::BIGINT AS rows, max(found) / (max(t.n) * product(share)) AS lift
FROM sets, total t, alone
WHERE found * 10000 >= t.n AND members & (1 << k) > 0
GROUP BY members
