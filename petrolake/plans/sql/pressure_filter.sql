-- DuckDB reference for the pressure_filter query.
SELECT * FROM well_landing
WHERE reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
