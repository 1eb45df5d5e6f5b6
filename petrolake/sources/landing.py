"""Landing well files: reading against the declared schema, and exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.operators.engineering import nan_to_null
from petrolake.schemas import WELL_SCHEMA, require_columns
from petrolake.sources.tables import UnsafeOverwrite, reads_from

#: What a column reads as in a file that lacks it, by type; no well has such values.
ABSENT = {"string": "(no such column)", "double": -1.5e308, "bigint": -(2**63) + 1}


def read_landing(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Landing Parquet (a file or a folder of files) with all columns that any footer declares.

    With ``check`` the fourteen well columns must be present with their
    declared types; extra columns pass through.  Values are not touched.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return require_columns(df, WELL_SCHEMA) if check else df


def read_complete_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows as by :func:`read_landing`; reading fails at a file that lacks a well column.

    Spark gives NULL for a column that only some files have.  Here it gives a
    marker instead, so the check needs no pass of its own.
    """
    fields, columns = [], []
    for field in read_landing(spark, path).schema.fields:
        column = F.col(f"`{field.name}`")
        if field.name in WELL_SCHEMA.names:
            marker = ABSENT[field.dataType.simpleString()]
            default = f"'{marker}'" if isinstance(marker, str) else f"CAST('{marker}' AS {field.dataType.simpleString()})"
            field = T.StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": default})
            message = F.lit(f"a landing file lacks the column {field.name}")
            column = F.when(column == F.lit(marker), F.raise_error(message)).otherwise(column).alias(field.name)
        fields.append(field)
        columns.append(column)
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*columns)


def write_landing(df: DataFrame, path: str) -> None:
    """Write a well table as landing Parquet with NaN stored as NULL.

    A second export to the same location replaces the first.
    """
    if reads_from(df, path):
        raise UnsafeOverwrite(f"refusing to overwrite {path}: the rows are read from it")
    nan_to_null(df).write.mode("overwrite").parquet(path)
