-- DuckDB reference for the porosity_filter query.
SELECT * FROM well_landing
WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
