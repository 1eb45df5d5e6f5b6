"""Withdrawal of faulty landing deliveries from every layer.

Bronze loses the rows of the withdrawn files.  In current silver a well whose
row came from one of them gets back the row that it had replaced, which bronze
still holds.  Gold is built again from silver.  Each step finds what is left to
do in the stored tables, so a withdrawal that stopped half way is completed by
running it again, and one that is repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrolake.plans import jobs
from petrolake.plans.upsert import merge_current, valid_delivery_rows
from petrolake.sources.tables import BRONZE, SILVER, Lake, read_table, replace_table


def withdraw_deliveries(spark: SparkSession, lake: Lake, files: DataFrame) -> None:
    """Leave all layers of ``lake`` as if the deliveries in ``files`` (column ``landing_file``) had never come.

    ``files`` must not be read from the lake itself.  Only wells that lose
    their row are looked up in bronze.
    """
    bronze_uri, silver_uri = lake.uri(BRONZE, jobs.BRONZE_TABLE), lake.uri(SILVER, jobs.CURRENT_TABLE)
    files = files.select("landing_file").distinct()
    replace_table(read_table(spark, bronze_uri, lake.fmt).join(files, "landing_file", "left_anti"), bronze_uri, lake.fmt)

    current = read_table(spark, silver_uri, lake.fmt)
    robbed = current.join(files, "landing_file", "left_semi").select("well_id")
    earlier = valid_delivery_rows(read_table(spark, bronze_uri, lake.fmt)).join(robbed, "well_id", "left_semi")
    kept = current.join(files, "landing_file", "left_anti")
    replace_table(kept.unionByName(merge_current(None, earlier)).select(*current.columns), silver_uri, lake.fmt)
    jobs.run_gold(spark, lake, silver_table=jobs.CURRENT_TABLE)
