"""Exact ranked keyword search over an index grouped by document length.

Documents whose length gives the same normaliser form a stratum.  Within one, a
term's share of a score depends on its number of occurrences alone, so it is
computed once for each such number.  The largest numbers in a stratum bound
what any of its documents can score; strata are visited from the highest bound
down, and a query skips those that cannot reach its best documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrolake.session import stored

TOP = 10
#: Turns a UTF-8 text into terms between blanks: ASCII letters in lower case, digits and all other characters stay.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
SEED = 42
#: Bits of the filter that leaves out terms of no query; it has this size whatever the number of queries.
FILTER_BITS = 23
#: Term hashes that a task remembers.
REMEMBERED_TERMS = 1_000_000
#: Postings of a task, postings of a stratum that are scored at once, queries of a task, and cells of its table of weights.
SHARE_POSTINGS = 2_000_000
SLICE_POSTINGS = 16_384
BLOCK_QUERIES = 256
WEIGHT_CELLS = 8_000_000

INDEXED = pa.schema({"id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())})
#: The same result in plain SQL, over views ``documents`` and ``benchmark``.
REFERENCE_SQL = Path(__file__).with_name("lexical_search.sql")


def terms_of(text: str) -> list[bytes]:
    """Terms of a text in order."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


class _Hashes(dict):
    """Signed 64-bit hash of each term, None for terms that the filter leaves out."""

    def __init__(self, asked: bytes | None):
        self.asked = asked

    def __missing__(self, term: bytes) -> int | None:
        if len(self) >= REMEMBERED_TERMS:
            self.clear()
        found = xxhash.xxh64_intdigest(term, SEED)
        bit = found >> (64 - FILTER_BITS)
        wanted = self.asked is None or self.asked[bit >> 3] >> (bit & 7) & 1
        self[term] = value = found - (found >> 63 << 64) if wanted else None
        return value


def indexed(texts: DataFrame, key: str, text: str, asked: bytes | None = None) -> DataFrame:
    """``id``, number of terms ``n``, distinct ``terms`` as hashes and their ``counts``, for every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(asked)
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for value in batch.column(1).to_pylist():
                words = terms_of(value or "")
                found = [(h, n) for word, n in Counter(words).items() if (h := hashes[word]) is not None]
                terms += [h for h, _ in found]
                counts += [n for _, n in found]
                sizes.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int64())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], schema=INDEXED)

    return texts.select(F.col(key).cast("long"), F.col(text)).mapInArrow(count, "id long, n long, terms array<long>, counts array<long>")


def term_filter(queries: DataFrame) -> bytes:
    """One bit for each hash range that holds a term of the queries."""
    bit = F.shiftrightunsigned("term", 64 - FILTER_BITS) + 1
    terms = queries.select(F.explode("terms").alias("term")).select(bit.alias("bit"))
    parts = terms.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = bytearray(1 << (FILTER_BITS - 3))
    for r in parts.collect():
        out[(r["part"] - 1) * len(r["bits"]) : r["part"] * len(r["bits"])] = r["bits"]
    return bytes(out)


def _impact(count: np.ndarray, m: int) -> np.ndarray:
    """What a term of weight 1 adds to the score for its number of occurrences."""
    return 1_000_000_000 * count // (1000 * count + 8 * m)


def best_in_share(queries: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, m: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], top: int) -> list[list[tuple[int, int]]]:
    """For each query, given as terms and weights, the best documents of a share and their scores."""
    vocabulary = np.unique(np.concatenate([t for t, _ in queries]))
    if len(queries) > 1 and len(queries) * len(vocabulary) > WEIGHT_CELLS:
        half = len(queries) // 2
        return [x for part in (queries[:half], queries[half:]) for x in best_in_share(part, ids, m, terms, counts, top)]
    weights = np.zeros((len(queries), len(vocabulary)), np.int64)
    for row, (own, weight) in zip(weights, queries):
        row[np.searchsorted(vocabulary, own)] = weight

    by_m = np.argsort(m, kind="stable")
    ids, m = ids[by_m], m[by_m]
    doc = np.repeat(np.arange(len(ids)), [len(terms[k]) for k in by_m])
    term, count = (np.concatenate([x[k] for k in by_m]) for x in (terms, counts))
    place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
    asked = vocabulary[place] == term
    doc, place, count = doc[asked], place[asked], count[asked]

    slices, bounds = [], []
    for start, end in _slices(doc, m):
        own_m = m[doc[start]]
        by_count, at = np.unique(count[start:end], return_inverse=True)
        impact = _impact(by_count, own_m)[at]
        own, order = place[start:end], np.argsort(place[start:end], kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        bounds.append(weights[:, own[order[first]]] @ np.maximum.reduceat(impact[order], first))
        slices.append((start, end, impact))

    score, found = np.zeros((len(queries), top), np.int64), np.full((len(queries), top), np.iinfo(np.int64).max)
    for k in sorted(range(len(slices)), key=lambda k: -bounds[k].max()):
        active = np.flatnonzero((bounds[k] >= score[:, -1]) & (bounds[k] > 0))
        if not len(active):
            continue
        start, end, impact = slices[k]
        first = np.flatnonzero(np.diff(doc[start:end], prepend=-1))
        scores = np.add.reduceat(weights[np.ix_(active, place[start:end])] * impact, first, axis=1)
        better = scores.max(axis=1) >= np.maximum(score[active, -1], 1)
        active, scores = active[better], scores[better]
        all_scores = np.hstack([score[active], scores])
        all_ids = np.hstack([found[active], np.broadcast_to(ids[doc[start + first]], scores.shape)])
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :top]
        score[active], found[active] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return [[(int(i), int(s)) for i, s in zip(*of_query) if s > 0] for of_query in zip(found, score)]


def _slices(doc: np.ndarray, m: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of postings of whole documents with equal ``m``; strata with many postings are cut."""
    ends = np.append(np.flatnonzero(np.diff(doc)) + 1, len(doc)) if len(doc) else []
    start, last = 0, 0
    for end in ends:
        if last > start and (m[doc[end - 1]] != m[doc[start]] or end - start > SLICE_POSTINGS):
            yield start, last
            start = last
        last = end
    if last > start:
        yield start, last


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only documents with an id and a score above 0 are listed; ties go to the smaller id.
    NULL, empty and symbol-only texts have no terms: such documents count for
    nothing and such queries find nothing.  Repeated documents count as
    documents of their own, and repeated queries each get their own result.
    Other columns are ignored.

    Documents are dealt to shares with a bounded number of postings, and queries
    to blocks of bounded size.  Terms count as equal if their 64-bit hashes are.
    """
    asked = stored(queries.select(F.monotonically_increasing_id().alias("row"), F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "queries")
    query_terms = stored(indexed(asked, "row", "text"), "query-terms")
    index = stored(indexed(docs, doc_id, text, term_filter(query_terms)), "term-counts")

    n_docs, n_terms, n_postings = index.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    n_queries = query_terms.count()
    shares, blocks = 1 + (n_postings or 0) // SHARE_POSTINGS, 1 + n_queries // BLOCK_QUERIES
    m = F.expr(f"25 + (cast(75 * n as decimal(20, 0)) * {n_docs}) div {n_terms or 1}")
    postings = index.where("id IS NOT NULL AND size(terms) > 0").select(
        "id", m.alias("m"), "terms", "counts", F.pmod(F.xxhash64("id", "terms"), F.lit(shares)).alias("share"), _each(blocks).alias("block")
    )

    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = query_terms.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("id", F.col("t.terms").alias("term"), F.col("t.counts").alias("times"))
    weighted = weighted.join(holding, "term").select("id", F.struct("term", (weight * F.col("times")).alias("weight")).alias("w")).where("w.weight > 0")
    weighted = weighted.groupBy("id").agg(F.collect_list("w").alias("w"))
    spread = weighted.select("id", F.col("w.term").alias("terms"), F.col("w.weight").alias("weights"), F.pmod("id", F.lit(blocks)).alias("block"), _each(shares).alias("share"))

    def rank(block: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(block) and len(share):
            best = best_in_share(list(zip(block["terms"], block["weights"])), share["id"].to_numpy(), share["m"].to_numpy(), list(share["terms"]), list(share["counts"]), top)
            rows = [(row, *hit) for row, hits in zip(block["id"], best) for hit in hits]
        return pd.DataFrame(rows, columns=["row", "doc_id", "score"]).astype("int64")

    keys = ["share", "block"]
    found = spread.groupBy(keys).cogroup(postings.groupBy(keys)).applyInPandas(rank, "row long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).join(asked.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")


def _each(count: int):
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
