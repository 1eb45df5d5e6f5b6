"""Near duplicates by SimHash.

A text's fingerprint has a bit set where over half of its shingle hashes have
it set, so similar texts differ in few bits.  Fingerprints are cut into blocks,
two more than the largest distance: close ones then agree on two whole blocks
at least.  Fingerprints are joined on every pair of blocks and their distance
is verified.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.operators.components import connected_components
from petrolake.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Up to this many fingerprints that agree on two blocks are compared pair by pair.
PAIRWISE_UP_TO = 64


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed number; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes.lower changes A-Z only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8")
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column; NULL counts as an empty text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts.fillna("")], dtype="int64")

    return fingerprints(text)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_distance`` (0 to 2) bits apart.

    ``prints`` holds distinct fingerprints in column ``fingerprint``.  Where
    many of them agree on two blocks, pairs would grow with the square of
    their number.  There each fingerprint is listed under itself and all its
    one-bit changes; two share an entry exactly if they are at most two bits
    apart, and each entry links its fingerprints to the smallest of them.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    n_blocks = max_distance + 2
    edges = [round(64 * k / n_blocks) for k in range(n_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
    keys = [F.struct(F.lit(k).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))).alias("shared")) for k, (x, y) in enumerate(combinations(masks, 2))]
    blocks = prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    sizes = blocks.groupBy("pair", "shared").count().where("count > 1")
    blocks = stored(blocks.join(sizes, ["pair", "shared"]), "blocks")

    small = blocks.where(F.col("count") <= PAIRWISE_UP_TO)
    left, right = small.select("pair", "shared", F.col("fingerprint").alias("a")), small.select("pair", "shared", F.col("fingerprint").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["pair", "shared"]).where((F.col("a") < F.col("b")) & (distance <= max_distance)).select("a", "b")

    crowded = blocks.where(F.col("count") > PAIRWISE_UP_TO).select("fingerprint").distinct()
    changes = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << k)) for k in range(64)])
    listed = crowded.select("fingerprint", F.explode(changes).alias("change")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("entry"))
    if max_distance == 2:
        least = listed.groupBy("entry").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
        near = listed.join(least, "entry").select("a", F.col("fingerprint").alias("b"))
    else:
        near = listed.join(crowded.select(F.col("fingerprint").alias("a")), F.col("entry") == F.col("a")).where(F.lit(max_distance) == 1).select("a", F.col("fingerprint").alias("b"))
    return pairs.union(near.where("a <> b")).distinct()


def simhash_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group.  Texts without words, NULL
    included, share fingerprint zero.  Rows without an id take no part.
    Repeated rows each appear in the result.  Other columns are ignored.
    """
    prints = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), simhash_column(F.col(text), shingle_words).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    grouped = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    heads = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(heads, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
