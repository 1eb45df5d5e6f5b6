-- DuckDB reference for the productivity_index query.
SELECT *,
       CASE WHEN isnan(initial_production_day1) OR isnan(reservoir_pressure) OR reservoir_pressure = 0
            THEN NULL ELSE initial_production_day1 / reservoir_pressure * 100 END AS productivity_index
FROM well_landing
