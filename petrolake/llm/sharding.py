"""Deal documents to shards of equal size, with linked documents together.

Built from DataFrame functions only.  Linked documents start out spread over the
shards.  Turn by turn, each group of them moves to the shard that holds most of
it, as far as that shard's quota has room; quotas are even shares of all bytes.
Groups larger than a shard move in parts.  Documents without links, and groups
that found no room, then fill the shards up to the same size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.session import stored

SHARDS = 16
#: Members of a group are pooled in so many cells, so that a group of any size moves in bounded steps.
CELLS = 256
#: A group larger than a shard moves in parts of about this share of one.
PART_OF_SHARD = 0.25
#: Groups that want to move are admitted in so many lots a shard.
LOTS = 1024
#: The rest is placed in so many lots.
FILLER_LOTS = 65_536
#: About so many rows of a shard are numbered by one task.
ROWS_PER_BIN = 100_000


def _lot(lots: int, *of: str | Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(lots)).cast("int")


def _linked_pieces(rows: DataFrame, shards: int, share: float) -> DataFrame:
    """Groups of two or more documents, by ``link``, ``part`` and ``cell``, with their bytes and first shard."""
    pieces = rows.where("link IS NOT NULL").groupBy("link", "cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    groups = pieces.groupBy("link").agg(F.sum("bytes").alias("all_bytes"), F.sum("n").alias("members")).where("members > 1")
    parts = F.when(F.col("all_bytes") > share, F.ceil(F.col("all_bytes") / (PART_OF_SHARD * share))).otherwise(1)
    part = F.floor(F.col("cell") * F.least(parts, F.lit(CELLS)) / CELLS).cast("int")
    return pieces.join(groups, "link").select("link", part.alias("part"), "cell", "bytes", (F.col("cell") % shards).alias("shard"), F.lit(False).alias("settled"))


def _turn(pieces: DataFrame, room: list[int], turn: int) -> DataFrame:
    """Move the groups that are not settled to the shard with most of their bytes, as far as there is room."""
    held = F.array(*[F.sum(F.when(F.col("shard") == k, F.col("bytes")).otherwise(0)) for k in range(len(room))])
    groups = pieces.where("NOT settled").groupBy("link", "part").agg(F.sum("bytes").alias("all_bytes"), held.alias("held"))
    choices = F.array(*[F.when(F.col("all_bytes") <= free, F.struct(F.get("held", F.lit(k)).alias("held"), F.xxhash64("link", "part", F.lit(k)).alias("draw"), F.lit(k).alias("shard"))) for k, free in enumerate(room)])
    wishes = groups.select("link", "part", "all_bytes", F.array_max(choices)["shard"].alias("to"), _lot(LOTS, "link", "part", F.lit(turn)).alias("lot")).where("to IS NOT NULL")
    # At most LOTS rows a shard; the smallest lots come first, so some always fit.
    lots = wishes.groupBy("to", "lot").agg(F.sum("all_bytes").alias("lot_bytes"))
    so_far = F.sum("lot_bytes").over(Window.partitionBy("to").orderBy("lot_bytes", "lot").rowsBetween(Window.unboundedPreceding, 0))
    admitted = lots.withColumn("so_far", so_far).where(F.col("so_far") <= F.get(F.array(*map(F.lit, room)), F.col("to"))).select("to", "lot")
    moves = wishes.join(admitted, ["to", "lot"]).select("link", "part", "to")
    return pieces.join(moves, ["link", "part"], "left").select(
        "link", "part", "cell", "bytes", F.coalesce("to", "shard").alias("shard"), (F.col("settled") | F.col("to").isNotNull()).alias("settled")
    )


def _fill(lots: dict[int, int], room: list[int]) -> list[int]:
    """Shard of each lot: the largest lots first, each to the shard with most room."""
    shard_of = [0] * FILLER_LOTS
    most = [(-free, k) for k, free in enumerate(room)]
    heapq.heapify(most)
    for lot in sorted(lots, key=lambda lot: (-lots[lot], lot)):
        used, k = most[0]
        shard_of[lot] = k
        heapq.heapreplace(most, (used + lots[lot], k))
    return shard_of


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", link: Column | None = None) -> DataFrame:
    """Place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and one more; shards have nearly equal
    sums of it.  Documents with equal ``link`` are kept in one shard where that
    allows it; by default those with equal texts are linked.  ``slot`` numbers
    the documents of a shard from 0.  NULL texts count as empty ones.  Repeated
    rows and rows without an id are placed like any other, and other columns are
    ignored.  Documents whose ``link`` is NULL have no links.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        (F.md5(body.cast("binary")) if link is None else link).alias("link"),
    )
    rows = stored(rows.withColumn("cell", _lot(CELLS, "row")), "sizes")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    share = -(-(total or 0) // shards)

    pieces, room, turn, open_pieces = stored(_linked_pieces(rows, shards, share), "linked"), [share] * shards, 0, None
    while True:
        settled = {r["shard"]: r["bytes"] for r in pieces.where("settled").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
        room = [share - settled.get(k, 0) for k in range(shards)]
        before, open_pieces = open_pieces, pieces.where("NOT settled").count()
        if open_pieces in (0, before):
            break
        turn += 1
        pieces = stored(_turn(pieces, room, turn), "linked")

    lot = _lot(FILLER_LOTS, "row", F.lit(1))
    homes = pieces.where("settled").select("link", "cell", "shard")
    placed = stored(rows.join(homes, ["link", "cell"], "left").select("row", "doc_id", "size", "text_crc32", "shard", lot.alias("lot")), "placed")
    lots = {r["lot"]: r["bytes"] for r in placed.where("shard IS NULL").groupBy("lot").agg(F.sum("size").alias("bytes")).collect()}
    filler = F.get(F.split(F.lit(",".join(map(str, _fill(lots, room)))), ","), F.col("lot")).cast("int")

    bins = 1 + n // (shards * ROWS_PER_BIN)
    final = placed.select("row", "doc_id", "size", "text_crc32", F.coalesce("shard", filler).alias("shard"), _lot(bins, "row", F.lit(2)).alias("bin"))
    counts = final.groupBy("shard", "bin").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("bin")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("row")) - 1
    numbered = final.withColumn("place", place).join(counts.select("shard", "bin", earlier.alias("earlier")), ["shard", "bin"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("place")).alias("slot"))
