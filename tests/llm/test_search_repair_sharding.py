"""Ranked search, conversation repair and sharding against slow versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from petrolake.llm import lexical_search, sharding
from petrolake.llm.conversation_repair import ANSWER, BLANK, DUPLICATE, FINAL, NEXT, START, TRUNCATED, Repair, fault_of, repair_report, repaired_turns

DOCS = "doc_id long, text string, id int, term string"
TURNS = "conv_id long, turn long, role string, text string, repeated boolean"


# --- ranked search ------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = lexical_search.search(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'")
    assert sorted(map(tuple, found.collect())) == sorted(tables.execute(lexical_search.REFERENCE_SQL.read_text()).fetchall())


def test_search_of_odd_rows(spark):
    docs = [(1, "Oil, WELL oil"), (2, "well"), (3, None), (4, ""), (5, "..."), (6, "oil " * 50_000), (2, "well"), (None, "oil well"), (7, "Öl ÖL öl")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in docs], DOCS)
    items = spark.createDataFrame([(1, "OIL"), (1, "OIL"), (2, None), (3, "?"), (4, "unknown"), (5, "ÖL"), (6, "well")], "item_id long, text string")
    found = defaultdict(list)
    for r in lexical_search.search(docs, items).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"]))
    assert sorted(found) == [1, 5, 6]
    assert sorted(found[1]) == [(1, 6), (1, 6), (2, 1), (2, 1)]  # each copy of an item has its own result
    assert found[5] == [(1, 7)]
    assert [doc for _, doc in found[6]] == [1, 2, 2]  # equal scores beside one very long text
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_bounds_and_slices_lose_no_document(monkeypatch):
    pick = np.random.default_rng(3)
    terms = [np.sort(pick.choice(40, pick.integers(1, 12), replace=False)) for _ in range(400)]
    counts = [pick.integers(1, 9, len(t)) for t in terms]
    m, ids = pick.integers(25, 60, 400), np.arange(400)
    queries = [(np.sort(pick.choice(60, 6, replace=False)), pick.integers(1, 9000, 6)) for _ in range(30)]
    expected = []
    for own, weights in queries:
        weight = dict(zip(own.tolist(), weights.tolist()))
        scores = [(-sum(weight.get(t, 0) * (10**9 * c // (1000 * c + 8 * k)) for t, c in zip(ts.tolist(), cs.tolist())), i) for i, (ts, cs, k) in enumerate(zip(terms, counts, m.tolist()))]
        expected.append([(i, -s) for s, i in sorted(scores)[:10] if s])
    monkeypatch.setattr(lexical_search, "SLICE_POSTINGS", 20)
    monkeypatch.setattr(lexical_search, "WEIGHT_CELLS", 100)
    assert lexical_search.best_in_share(queries, ids, m, terms, counts, 10) == expected


# --- conversation repair ------------------------------------------------------


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, by trying everything."""

    @functools.cache
    def best(i: int, state: int, inserted: int = 0) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and state in FINAL else []
        if inserted < 3:
            options.append((2, "I", best(i, ANSWER[state], inserted + 1)))
        if i < len(turns):
            role, fault = turns[i]
            options.append((3, "D", best(i + 1, state)))
            if fault not in (BLANK, DUPLICATE):
                late = fault == TRUNCATED
                options.append((2 + late, "R", best(i + 1, ANSWER[state])))
                if (state, role[:1]) in NEXT:
                    options.append((late, "K", best(i + 1, NEXT[state, role[:1]])))
        return min(((o[0] + o[2][0], o[1] + o[2][1]) if len(o) == 3 else o for o in options), default=(10**9, ""))

    return best(0, START)


def test_repair_is_the_cheapest():
    pick = random.Random(5)
    for roles in (["user", "assistant", "system", "x"], ["user", "assistant"], ["user"]):
        for _ in range(1500):
            turns = [(pick.choice(roles), pick.choice([None, None, BLANK, TRUNCATED])) for _ in range(pick.randrange(12))]
            search, edits = Repair(), []
            for role, fault in turns:
                edits += search.read(role, "text", fault)
            cost, rest = search.finish()
            assert (cost, "".join(e.letters for e in edits + rest)) == _cheapest(turns)


def test_settled_edits_leave_memory():
    pick, search, waiting = random.Random(1), Repair(), 0
    for _ in range(20_000):
        for _ in search.read(pick.choice(["user", "assistant"]), "text", pick.choice([None, BLANK, TRUNCATED])):
            pass
        waiting = max(waiting, *(len(search._path(path)) for *_, path in search.survivors.values()))
    assert waiting < 50


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hello."),
        (2, 5, "assistant", "Yes."), (2, 5, "assistant", "Yes."), (2, 7, "user", "Thanks"), (2, None, "system", "Be kind."),
        (3, 0, None, None), (3, 1, "user", " \t"),
        (4, 0, "user", "One."), (4, 1, "user", "Two."), (4, 2, "user", "Three."),
        (None, 0, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, True) for r in rows], TURNS)
    found = {r["conv_id"]: r for r in repair_report(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello there.", "assistant:Hello."))
    assert tuple(found[2])[1:7] == (1, 0, 1, 1, 2, 8) and found[2]["audit"] == "KIKDD"
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest())
    said = repaired_turns(turns).where("conv_id = 4").orderBy("place").collect()
    assert found[4]["audit"] == "KIKR" == "".join(r["edit"] for r in said)
    assert [(r["role"], r["text"]) for r in said] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three.")]
    assert sorted(found) == [1, 2, 3, 4] and repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_long_conversation_equals_slow_report(spark):
    pick = random.Random(2)
    turns = [(pick.choice(["user", "assistant"]), pick.choice(["", "Yes.", "No", f"Turn {i}."])) for i in range(150)]
    rows = [(9, i, role, text, False) for i, (role, text) in enumerate(turns)]
    found = repair_report(spark.createDataFrame(pick.sample(rows, len(rows)), TURNS)).first()
    faults = [fault_of(text, turns.index((role, text)) < i) for i, (role, text) in enumerate(turns)]
    assert (found["cost"], found["audit"]) == _cheapest([(role, fault) for (role, _), fault in zip(turns, faults)])
    assert [found[f] for f in (BLANK, DUPLICATE, TRUNCATED)] == [Counter(faults)[f] for f in (BLANK, DUPLICATE, TRUNCATED)]


# --- sharding -----------------------------------------------------------------


def _shards(docs, **options):
    rows = sharding.shard_documents(docs, **options).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    return rows


def test_shards_are_even_and_copies_stay_together(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices("abc é", k=pick.randrange(400))) for _ in range(600)]
    texts += [text for text in texts[:60] for _ in range(pick.randrange(1, 5))] + [None, None, "", ""]
    rows = _shards(spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], DOCS))
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    sizes, homes = Counter(), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 16
    assert max(map(len, homes.values())) == 1


def test_shards_of_one_huge_group_are_even(spark):
    copies = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same text").alias("text"))
    sizes = Counter()
    for r in _shards(copies, shards=4):
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 20
    assert _shards(copies.limit(0)) == [] and len(_shards(copies.limit(1))) == 1


def test_shards_follow_given_links(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    homes = defaultdict(set)
    for r in _shards(docs, link=F.when(F.col("doc_id") < 300, F.floor(F.col("doc_id") / 5))):
        if r["doc_id"] < 300:
            homes[r["doc_id"] // 5].add(r["shard"])
    assert {len(own) for own in homes.values()} == {1}
