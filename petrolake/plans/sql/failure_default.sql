-- DuckDB reference for the failure_default query.
SELECT * REPLACE (coalesce(failure_type, 'NONE') AS failure_type)
FROM well_landing
