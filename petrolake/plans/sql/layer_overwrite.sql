-- DuckDB reference for the layer_overwrite query.
SELECT * FROM well_landing
