"""Helpers shared by the text operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than blanks and the control characters 9 to 13.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``name.parquet`` below the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that their names meet no others on the way."""
    return F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in df.columns])


def utf8_words(text: str) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at the same characters as ``WORD``."""
    return text.encode("utf-8", "replace").split()
