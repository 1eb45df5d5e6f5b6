-- DuckDB reference for the landing_scan query.
SELECT * FROM well_landing
