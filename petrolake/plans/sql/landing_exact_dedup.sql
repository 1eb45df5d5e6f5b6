-- DuckDB reference for the landing_exact_dedup query.
SELECT DISTINCT * FROM well_landing
