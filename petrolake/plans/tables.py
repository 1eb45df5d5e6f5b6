"""Locations of the input tables inside a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Query functions take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrolake.schemas import DESIGN_SCHEMA, READING_SCHEMA, require_columns

LANDING = "well_landing"
DESIGNS = "completion_designs"
READINGS = "well_readings"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_path(data_dir: str) -> str:
    return table_path(data_dir, LANDING)


def load_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(spark.read.parquet(table_path(data_dir, DESIGNS)), DESIGN_SCHEMA)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(spark.read.parquet(table_path(data_dir, READINGS)), READING_SCHEMA)
