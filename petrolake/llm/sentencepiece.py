"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A byte-pair encoding is the one way to cut a text into pieces such that every
two neighbours, encoded on their own, stay those two pieces.  So the parts of a
giant text can be encoded apart.  Its cuts lie where few pieces can reach
across; the state at a cut is how far the piece across it reaches.  Each chunk
gives a matrix from the state at its start to the state at its end.  Entries
add up pieces along a path and are missing (minus infinity in max-plus terms)
where neighbours do not fit.  The matrices combine associatively, and the one
path through all of them tells each chunk which of its encodings is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.session import stored

#: Texts of more characters are cut into chunks of about ``CHUNK_CHARS``.
GIANT_CHARS = 60_000
CHUNK_CHARS = 20_000
#: A cut may move back by so many characters to a place with fewer states.
CUT_WINDOW = 64

#: A matrix entry: number of pieces on the path, its first piece and its last, as written in the text.
Entry = tuple[int, str, str]
Matrix = dict[tuple[int, int], Entry]


class Pieces:
    """A byte-pair model that encodes any part of a text as if it stood inside one."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = file.read()
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A message field given again overrides the first one: field 3 is the normaliser, its field 3 the blank before a text.
        self.part = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x02\x18\x00")
        pieces = range(self.whole.get_piece_size())
        self.vocabulary = {self.whole.id_to_piece(i).replace("▁", " ") for i in pieces if not (self.whole.is_byte(i) or self.whole.is_control(i) or self.whole.is_unknown(i))}
        self.longest = max(map(len, self.vocabulary))

    def reaches(self, text: str, cut: int) -> list[int]:
        """How many characters behind ``cut`` a piece that starts before it can end; 0 stands for none across."""
        ends = {0}
        for start in range(max(0, cut - self.longest + 1), cut):
            ends.update(end - cut for end in range(cut + 1, min(len(text), start + self.longest) + 1) if text[start:end] in self.vocabulary)
        return sorted(ends)

    def cuts(self, text: str, chunk_chars: int) -> list[int]:
        """Where to cut a text; each cut has the fewest states nearby."""
        out = [0]
        while len(text) - out[-1] > 2 * chunk_chars:
            near = range(out[-1] + chunk_chars, out[-1] + chunk_chars - min(CUT_WINDOW, chunk_chars // 2), -1)
            out.append(min(near, key=lambda at: len(self.reaches(text, at))))
        return out

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when they meet."""
        if left not in self.vocabulary or right not in self.vocabulary:
            return True  # a character given as bytes merges with nothing
        return self.part.encode(left + right, out_type=str) == [left.replace(" ", "▁"), right.replace(" ", "▁")]

    def combine(self, a: Matrix, b: Matrix) -> Matrix:
        """The matrix of two neighbouring stretches of text."""
        out: Matrix = {}
        for (start, middle), (n, first, last) in a.items():
            for (enter, end), (more, next_first, next_last) in b.items():
                if enter == middle and self.fit(last, next_first):
                    out[start, end] = max(out.get((start, end), (-1, "", "")), (n + more, first, next_last))
        return out


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def encode_column(text: Column, model_file: str) -> Column:
    """Piece ids of each text, encoded whole; NULL stays NULL."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        whole = load_pieces(model_file).whole
        # Numbers in numpy arrays take a ninth of the memory of Python's.
        ids = [np.array(whole.encode(t.as_py()), np.int32) if t.is_valid else None for t in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    return encode(text)


def decode_column(ids: Column, model_file: str) -> Column:
    """The text of each list of piece ids; NULL stays NULL."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        whole = load_pieces(model_file).whole
        return pa.array((whole.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in rows), pa.string())

    return decode(ids)


def encode_documents(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text", giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """``doc_id`` and piece ``ids`` of every row, the same as if each text were encoded whole.

    NULL texts give NULL, empty ones an empty list; repeated rows and rows
    without an id are encoded like any other.  Other columns are ignored.
    Needs a byte-pair model that keeps the characters of a text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    giant = F.coalesce(F.length("text") > giant_chars, F.lit(False))
    ordinary = rows.where(~giant).select("doc_id", encode_column(F.col("text"), model_file).alias("ids"))

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model_file)
        for batch in batches:
            for row, doc, value in zip(batch["row"], batch["doc_id"], batch["text"]):
                value = " " + value.replace("▁", " ")  # the model takes both for a blank
                cuts = pieces.cuts(value, chunk_chars)
                for k, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(value)])):
                    starts, ends = pieces.reaches(value, start), pieces.reaches(value, end) if end < len(value) else [0]
                    part = value[start : end + ends[-1]]
                    yield pd.DataFrame({"row": [row], "doc_id": [doc], "chunk": [k], "part": [part], "size": [end - start], "starts": [starts], "ends": [ends]}).astype({"doc_id": "Int64"})

    def encodings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model_file)
        for batch in batches:
            for r in batch.itertuples():
                for start in r.starts:
                    for end in r.ends:
                        stretch = r.part[start : r.size + end]
                        ids = pieces.part.encode(stretch)
                        yield pd.DataFrame({"row": [r.row], "doc_id": [r.doc_id], "chunk": [r.chunk], "start": [start], "end": [end], "ids": [ids], "first": [_edge(pieces, ids, stretch, 0)], "last": [_edge(pieces, ids, stretch, -1)]}).astype({"doc_id": "Int64"})

    def right_path(doc: pd.DataFrame) -> pd.DataFrame:
        """The encoding to take of each chunk; nothing if no path leads through all of them."""
        pieces = load_pieces(model_file)
        matrices: dict[int, Matrix] = {}
        for r in doc.itertuples():
            matrices.setdefault(r.chunk, {})[r.start, r.end] = (r.n, r.first, r.last)
        order = sorted(matrices)
        so_far = [matrices[order[0]]]
        for k in order[1:]:
            so_far.append(pieces.combine(so_far[-1], matrices[k]))
        end, follower, path = 0, None, []
        for at in reversed(range(len(order))):
            own = matrices[order[at]]
            for (start, to), (_, first, last) in own.items():
                leads_here = at == 0 and start == 0 or at > 0 and any(e == start and pieces.fit(x[2], first) for (s, e), x in so_far[at - 1].items() if s == 0)
                if to == end and leads_here and (follower is None or pieces.fit(last, follower)):
                    path.append((doc["row"].iloc[0], order[at], start, to))
                    end, follower = start, first
                    break
        return pd.DataFrame(path if len(path) == doc["chunks"].iloc[0] else [], columns=["row", "chunk", "start", "end"])

    giants = stored(rows.where(giant).withColumn("row", F.monotonically_increasing_id()), "giants")
    cut = stored(giants.mapInPandas(chunks, "row long, doc_id long, chunk int, part string, size int, starts array<int>, ends array<int>"), "chunks")
    encoded = stored(cut.repartition("row", "chunk").mapInPandas(encodings, "row long, doc_id long, chunk int, start int, end int, ids array<int>, first string, last string"), "encodings")
    chunk_counts = cut.groupBy("row").agg(F.count("*").alias("chunks"))
    path = encoded.select("row", "chunk", "start", "end", F.size("ids").alias("n"), "first", "last").join(chunk_counts, "row").groupBy("row").applyInPandas(right_path, "row long, chunk int, start int, end int")
    path = stored(path, "paths")
    pathless = giants.join(path, "row", "left_anti").select("doc_id", encode_column(F.col("text"), model_file).alias("ids"))
    joined = encoded.join(path, ["row", "chunk", "start", "end"]).groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return ordinary.union(joined.select("doc_id", F.flatten("parts.ids").alias("ids"))).union(pathless)


def _edge(pieces: Pieces, ids: list[int], text: str, at: int) -> str:
    """The first (0) or last (-1) piece as written in the text; characters given as bytes stand for themselves."""
    if not ids:
        return ""
    return text[at] if pieces.whole.is_byte(ids[at]) or pieces.whole.is_unknown(ids[at]) else pieces.whole.id_to_piece(ids[at]).replace("▁", " ")
