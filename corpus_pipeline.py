"""Clean a text corpus and pack it into training sequences.

Each stage takes the documents its predecessor kept, as written to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.llm.common import read_table, whole_row
from petrolake.llm.packing import pack_documents
from petrolake.llm.quality_classifier import KEEP_FROM, fit_scorer, quality_score
from petrolake.llm.quality_rules import language_references, rule_verdicts
from petrolake.llm.queries import surrogate_key
from petrolake.llm.simhash import simhash_groups
from petrolake.llm.surrogates import pseudonymise
from petrolake.session import stored


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(rule_verdicts(F.col("text"), language_references(docs))["kept"])


def keep_by_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    return docs.where(quality_score(F.col("text"), fit_scorer(docs)) >= KEEP_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, or without ids any one.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = stored(docs.select(key.alias("key"), whole_row(docs).alias("doc")), "numbered")
    others = simhash_groups(numbered, "key", "doc.text").where("doc_id <> component_id").select("doc_id.row")
    return numbered.join(others, F.col("key.row") == F.col("row"), "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    return pseudonymise(docs, surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence; returns one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
