-- DuckDB reference for the landing_quality_report query.
WITH flagged AS (
  SELECT *,
         coalesce(porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity), false) AS porosity_ok,
         coalesce(reservoir_pressure > 0 AND NOT isnan(reservoir_pressure), false) AS pressure_ok
  FROM well_landing
),
per_file AS (
  SELECT landing_file,
         count(*) AS rows,
         count(*) FILTER (WHERE well_id IS NULL) AS null_well_ids,
         count(*) FILTER (WHERE NOT porosity_ok) AS porosity_rejects,
         count(*) FILTER (WHERE NOT pressure_ok) AS pressure_rejects,
         count(*) FILTER (WHERE porosity_ok AND pressure_ok) AS kept_rows
  FROM flagged
  GROUP BY landing_file
),
distinct_rows AS (
  SELECT landing_file, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM well_landing)
  GROUP BY landing_file
)
SELECT p.landing_file,
       CAST(p.rows AS BIGINT) AS rows,
       CAST(p.null_well_ids AS BIGINT) AS null_well_ids,
       CAST(p.porosity_rejects AS BIGINT) AS porosity_rejects,
       CAST(p.pressure_rejects AS BIGINT) AS pressure_rejects,
       CAST(p.kept_rows AS BIGINT) AS kept_rows,
       CAST(p.rows - d.distinct_rows AS BIGINT) AS repeated_rows
FROM per_file p JOIN distinct_rows d ON p.landing_file IS NOT DISTINCT FROM d.landing_file
