-- DuckDB reference for the pressure_from_depth query.
SELECT *, CASE WHEN isnan(tvd_depth) THEN NULL ELSE tvd_depth END * 14e-2 AS reservoir_pressure
FROM completion_designs
