-- DuckDB reference for the top_wells_lineage query.
WITH marked AS (
  SELECT *,
         coalesce(porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
                  AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure), false) AS kept,
         CASE WHEN kept AND NOT isnan(initial_production_day1)
              THEN initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
  FROM well_landing
),
top AS (
  SELECT well_id, productivity_index
  FROM marked
  WHERE kept
  ORDER BY productivity_index DESC NULLS LAST, well_id ASC NULLS LAST
  LIMIT 5
)
SELECT well_id, landing_file, landed_at, porosity, reservoir_pressure, initial_production_day1, productivity_index,
       CASE WHEN NOT kept THEN 'bronze'
            WHEN EXISTS (SELECT 1 FROM top t WHERE t.well_id = m.well_id
                         AND t.productivity_index IS NOT DISTINCT FROM m.productivity_index) THEN 'gold'
            ELSE 'silver' END AS layer
FROM marked m
WHERE well_id IN (SELECT well_id FROM top WHERE well_id IS NOT NULL)
