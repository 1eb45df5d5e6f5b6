-- DuckDB reference for the silver_quarantine query.
WITH flagged AS (
  SELECT *,
         coalesce(porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity), false) AS porosity_ok,
         coalesce(reservoir_pressure > 0 AND NOT isnan(reservoir_pressure), false) AS pressure_ok
  FROM well_landing
)
SELECT * EXCLUDE (porosity_ok, pressure_ok),
       CASE WHEN NOT porosity_ok AND NOT pressure_ok THEN 'porosity,pressure'
            WHEN NOT porosity_ok THEN 'porosity'
            ELSE 'pressure' END AS reject_reason
FROM flagged
WHERE NOT (porosity_ok AND pressure_ok)
