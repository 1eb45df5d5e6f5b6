-- DuckDB reference for the permeability_fit query.
WITH rows AS (
  SELECT porosity AS x, ln(permeability) AS y
  FROM completion_designs
  WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
    AND permeability > 0 AND NOT isnan(permeability)
)
SELECT regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CAST(count(*) AS BIGINT) AS n,
       regr_r2(y, x) AS r2
FROM rows
