-- DuckDB reference for the anomaly_flag query.
SELECT *,
       coalesce(failure_type <> 'NONE', false) AS is_anomalous,
       coalesce(failure_type <> 'None', false) AS is_anomalous_reference
FROM well_landing
