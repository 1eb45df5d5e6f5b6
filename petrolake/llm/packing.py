"""Pack tokenised documents into training sequences of a fixed length.

Documents are placed by the sum-of-squares rule: each goes where the squared
counts of open sequences, taken per length of free space, add up to the least.
That keeps gaps of all lengths in stock, so that later documents find one that
fits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.llm.tokens import byte_bpe, token_bytes
from petrolake.session import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Tokens that one task packs.  Each task leaves a few sequences unfilled, so a share is large.
TOKENS_PER_SHARE = 16_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, behind a shorter first one if needed."""
    first = n_tokens % capacity
    return [(0, first)] * (first > 0) + [(at, capacity) for at in range(first, n_tokens, capacity)]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule, longest pieces first."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free space; full and unopened ones count nothing
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        # Going from free space g to g - size changes the sum of squares by 2 * (count[g - size] - count[g]) + 2.
        change = 2 * (counts[: capacity + 1 - size] - counts[size:]) + 2
        change[0] = 1 - 2 * counts[size]  # the sequence becomes full and leaves the sum
        change[-1] = 2 * counts[capacity - size] + 1 if size < capacity else 0  # a new sequence
        change[:-1][counts[size:-1] == 0] = np.iinfo(np.int64).max
        if (fits := change[:-1]).size and fits.min() < np.iinfo(np.int64).max:
            change = fits  # a new sequence only where no open one has room
        gap = size + int(change.argmin())
        if gap == capacity:
            chosen = len(used)
            used.append(0)
        else:
            chosen = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[at], offset[at] = chosen, used[chosen]
        used[chosen] += size
        if gap > size:
            open_by_gap[gap - size].append(chosen)
            counts[gap - size] += 1
    return sequence, offset


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's pieces (``PIECES``); NULL texts count as empty and hold the end token only."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(tokenizer_dir)
        for batch in batches:
            owners, rows = [], []
            for at, value in enumerate(batch["text"].to_pylist()):
                ids = token_bytes(encoding, value or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                own = [(k, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)])) for k, (start, n) in enumerate(cut(len(ids) // 4, capacity))]
                owners += [at] * len(own)
                rows += own
            numbers = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(numbers[0], pa.int32()), *map(pa.array, numbers[1:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all documents; returns one row per piece (``PLACED``).

    Only documents longer than ``capacity`` are cut.  Repeated rows are packed
    once each, rows without an id as well.  Other columns are ignored, and an
    empty table gives no rows.  Pieces, without their texts, are dealt at
    random to shares of ``TOKENS_PER_SHARE`` tokens that are packed in
    parallel; full pieces need no packing and only get a number.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], doc_id, text, capacity), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shares = 1 + total // TOKENS_PER_SHARE

    def place(share: pa.Table) -> pa.Table:
        share = share.sort_by([(name, "ascending") for name in ("doc_id", "piece", "ids_crc32")])
        sequence, offset = pack(share["length"].to_numpy(), capacity)
        numbers = pa.array(sequence * shares + share["share"].to_numpy()), pa.array(offset)
        return share.drop_columns("share").append_column("sequence_id", numbers[0]).append_column("offset", numbers[1])

    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shares)))
    packed = dealt.where(F.col("length") < capacity).groupBy("share").applyInArrow(place, PLACED)
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.union(full)
