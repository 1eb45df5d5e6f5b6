-- DuckDB reference for the permeability_estimate query.
SELECT *,
       exp(25e0 * CASE WHEN isnan(porosity) THEN NULL ELSE porosity END + -3e0 + coalesce(CASE WHEN isnan(perm_residual) THEN NULL ELSE perm_residual END, 0e0)) AS permeability_estimate
FROM completion_designs
