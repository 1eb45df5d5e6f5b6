-- DuckDB reference for the silver_repair query.
WITH repaired AS (
  SELECT * REPLACE (
           CASE WHEN porosity > 1 AND porosity <= 100 THEN porosity / 100 ELSE porosity END AS porosity,
           CASE WHEN reservoir_pressure IS NULL OR isnan(reservoir_pressure) THEN tvd_depth * 14e-2
                ELSE reservoir_pressure END AS reservoir_pressure,
           CASE WHEN failure_type IS NULL OR upper(trim(failure_type, ' ')) = 'NONE' THEN 'NONE'
                WHEN upper(trim(failure_type, ' ')) = 'SCREENOUT' THEN 'SCREENOUT'
                ELSE failure_type END AS failure_type),
         porosity AS old_porosity, reservoir_pressure AS old_pressure, failure_type AS old_label
  FROM well_landing
)
SELECT * EXCLUDE (old_porosity, old_pressure, old_label),
       failure_type <> 'NONE' AS is_anomalous,
       CASE WHEN NOT isnan(initial_production_day1) THEN initial_production_day1 / reservoir_pressure * 100 END
         AS productivity_index,
       list_filter([CASE WHEN porosity <> old_porosity THEN 'porosity' END,
                    CASE WHEN reservoir_pressure IS DISTINCT FROM old_pressure THEN 'reservoir_pressure' END,
                    CASE WHEN failure_type IS DISTINCT FROM old_label THEN 'failure_type' END],
                   lambda x: x IS NOT NULL) AS repaired_columns
FROM repaired
WHERE porosity BETWEEN 0 AND 45e-2 AND NOT isnan(porosity)
  AND reservoir_pressure > 0 AND NOT isnan(reservoir_pressure)
