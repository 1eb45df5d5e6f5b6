"""The text operators applied to whole tables; each function takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.llm import lexical_search
from petrolake.llm.common import read_table
from petrolake.llm.language_id import fit_language_model, language_column
from petrolake.llm.packing import pack_documents
from petrolake.llm.quality_classifier import classify_quality
from petrolake.llm.quality_rules import quality_rules
from petrolake.llm.sentencepiece import decode_column, encode_documents
from petrolake.llm.sharding import shard_documents
from petrolake.llm.simhash import simhash_groups
from petrolake.llm.surrogates import pseudonymise
from petrolake.llm.topk import nearest_vectors

#: Setting that holds the secret key of the surrogates.
SURROGATE_KEY = "spark.petrolake.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The key set for the surrogates; without one the session draws its own and keeps it."""
    if not spark.conf.get(SURROGATE_KEY, ""):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return pseudonymise(read_table(spark, data_dir, "documents"), surrogate_key(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, by checksum of the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(docs, model)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.crc32(decode_column(F.col("ids"), model)).alias("decoded_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have equal bytes and copies stay together."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
