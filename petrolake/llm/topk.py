"""Exact nearest vectors by inner product, read from sorted lists without random access.

For every component the vectors of a block are listed in order of that
component.  A query reads the lists from the end that adds most to its score.
After each depth every vector has a lower and an upper bound: what has been
read, plus the least or most that the unread lists can still add.  Reading
stops for a query once no vector outside its best few can reach them, and only
the vectors still in question get their full scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
#: Largest numbers of candidates and of queries that one task compares at a time.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
#: Shares of each list read before the bounds are looked at.
DEPTHS = (0.25, 0.5, 0.75, 0.9, 0.97)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, top: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows of ``vectors`` that hold its ``top`` best scores, ties included, and their scores.

    Works on whole numbers held as doubles, which are exact below 2 to the 53rd.
    """
    n = len(vectors)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    ordered = np.sort(vectors, axis=0)
    place = np.empty(vectors.shape, np.int64)
    np.put_along_axis(place, np.argsort(vectors, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    least, most = ordered[0], ordered[-1]
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.arange(0), np.arange(0))] * len(queries)
    open_queries = np.arange(len(queries))
    for depth in (int(n * share) for share in DEPTHS):
        if n <= 4 * top or not len(open_queries):
            break
        from_top, from_bottom = place >= n - depth, place < depth
        q_up, q_down = up[open_queries], down[open_queries]
        read = (vectors * from_top) @ q_up.T + (vectors * from_bottom) @ q_down.T
        next_up, next_down = ordered[n - 1 - depth], ordered[depth]
        upper = read + (~from_top).astype(float) @ (q_up * next_up).T + (~from_bottom).astype(float) @ (q_down * next_down).T
        lower = read + (~from_top).astype(float) @ (q_up * least).T + (~from_bottom).astype(float) @ (q_down * most).T
        bar = np.partition(lower, n - top, axis=0)[n - top]
        candidates = upper >= bar
        few = candidates.sum(axis=0) <= max(4 * top, n // 16)
        for k in np.flatnonzero(few):
            found[open_queries[k]] = _resolve(queries[open_queries[k]], vectors, np.flatnonzero(candidates[:, k]), top)
        open_queries = open_queries[~few]
    if len(open_queries):  # their lists have been read to the end, where both bounds equal the score
        scores = queries[open_queries] @ vectors.T
        for k, own in zip(open_queries, scores):
            found[k] = _best(np.arange(n), own, top)
    return found


def _resolve(query: np.ndarray, vectors: np.ndarray, rows: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    return _best(rows, vectors[rows] @ query, top)


def _best(rows: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best of some rows; ``rows`` ascend, so ties go to the first ones."""
    if len(rows) > top:
        bar = np.partition(scores, len(scores) - top)[len(scores) - top]
        rows, scores = rows[scores >= bar], scores[scores >= bar]
    order = np.argsort(-scores, kind="stable")[:top]
    return rows[order], scores[order]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component, as doubles; NULL for vectors with missing or non-finite components."""
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale).cast("double")))


def nearest_vectors(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", embedding: str = "embedding", top: int = TOP) -> DataFrame:
    """The ``top`` best scores of each query row over all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id.  Rows with a NULL id, or a NULL vector or component or a
    non-finite one, take no part.  Vectors of different lengths are not
    compared.  Repeated rows count as rows of their own, each with its own
    results, but no row is compared with its own id.  Vectors and queries are dealt to blocks of bounded size;
    each pair of blocks is one unit of work that returns ``top`` rows a query.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), whole_numbers(F.col(embedding)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL").withColumn("size", F.size("v"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, query_blocks = 1 + n // BLOCK_VECTORS, 1 + n_queries // BLOCK_QUERIES
    block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    everywhere = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    # Both sides come from the same rows; names of their own keep Spark from taking one side's columns for the other's.
    own_names = F.col("id").alias("other_id"), F.col("v").alias("other"), F.col("size").alias("other_size")
    candidates = rows.select(*own_names, block.alias("block"), everywhere(query_blocks).alias("query_block"))
    queries = rows.where("q").withColumn("row", F.monotonically_increasing_id()).select("row", "id", "v", "size", everywhere(blocks).alias("block"), query_block.alias("query_block"))

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(block):
            block = block.sort_values("other_id", kind="stable")
            ids, asked_ids = block["other_id"].to_numpy(), asked["id"].to_numpy()
            # A query's own rows may be among its best, so as many more are fetched.
            own = int(block["other_id"].value_counts().iloc[0])
            found = best_in_block(np.array(asked["v"].tolist(), float), np.array(block["other"].tolist(), float), min(len(ids), top + own))
            for row, query, (at, scores) in zip(asked["row"], asked_ids, found):
                others = ids[at] != query
                out += [(row, query, i, int(s)) for i, s in zip(ids[at][others][:top], scores[others][:top])]
        return pd.DataFrame(out, columns=["row", "query_id", "vec_id", "score"]).astype("int64")

    keys = ["block", "query_block"]
    best = queries.groupBy("size", *keys).cogroup(candidates.groupBy("other_size", *keys)).applyInPandas(compare, "row long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
