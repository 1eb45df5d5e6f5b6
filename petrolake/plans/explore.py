"""Ad-hoc SQL over layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREVIEW_SQL = """
SELECT well_id,
       round(productivity_index, 2) AS pi,
       failure_type,
       reservoir_pressure
FROM {view}
LIMIT {n}
"""

# Whether silver kept a delivery, and with what index, follows from its well and three measures.
LINEAGE_SQL = """
WITH top AS (SELECT DISTINCT well_id, productivity_index FROM gold WHERE well_id IS NOT NULL),
kept AS (
  SELECT DISTINCT well_id, porosity, reservoir_pressure, initial_production_day1, productivity_index
  FROM silver
  WHERE well_id IN (SELECT well_id FROM top)
)
SELECT b.well_id,
       b.landing_file,
       b.landed_at,
       b.porosity,
       b.reservoir_pressure,
       b.initial_production_day1,
       k.productivity_index,
       CASE WHEN k.well_id IS NULL THEN 'bronze' WHEN t.well_id IS NULL THEN 'silver' ELSE 'gold' END AS layer
FROM (SELECT * FROM bronze WHERE well_id IN (SELECT well_id FROM top)) b
LEFT JOIN kept k
  ON b.well_id = k.well_id
 AND b.porosity <=> k.porosity
 AND b.reservoir_pressure <=> k.reservoir_pressure
 AND b.initial_production_day1 <=> k.initial_production_day1
LEFT JOIN top t ON k.well_id = t.well_id AND k.productivity_index <=> t.productivity_index
"""


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run ``text`` with each DataFrame known to it by its keyword.

    The names hold inside the statement only, so views of the session keep
    theirs.  Filters and column pruning reach the scans behind the names.
    """
    names = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    body = text.replace("{", "{{").replace("}", "}}").strip().rstrip(";")
    if body[:4].upper() == "WITH":
        body = f"SELECT * FROM ({body})"
    return spark.sql(f"WITH {names} {body}" if views else body, **views)


def preview(spark: SparkSession, silver: DataFrame, n: int = 10, view: str = "silver_wells") -> DataFrame:
    """``n`` silver rows by SQL: id, index rounded to 2 places, label, pressure.

    No order is imposed, so Spark stops reading as soon as it has ``n`` rows.
    """
    return run_sql(spark, PREVIEW_SQL.format(view=view, n=int(n)), **{view: silver})


def top_wells_lineage(spark: SparkSession, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Bronze rows of the wells in the stored ranking, with their index and the furthest layer they reached."""
    return run_sql(spark, LINEAGE_SQL, bronze=bronze, silver=silver, gold=gold)
