"""Repair conversations with the cheapest edits, as they are read.

A sound conversation is empty, or alternates user and assistant behind an
optional system turn.  Faulty ones are repaired by keeping, relabelling,
deleting and inserting turns.  The search keeps the cheapest edits for each
state that a conversation can be in, as paths of one tree.  Nodes count what
refers to them: as soon as all paths share their first edits, these are final
and leave memory.  So a conversation is read as a stream, and only the part
whose best repair still depends on what follows is remembered.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: States of a conversation: nothing said yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads by the first letter of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_PAIRS = {"su", "ua", "au"}
#: Who speaks next in each state.
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: More insertions in a row never help.
MAX_INSERTIONS = 2
#: A conversation may end in these states.
FINAL = (START, ASSISTANT)
#: From behind an assistant's turn the rest costs at most so much more than from these states.
BEHIND = {START: COSTS[DELETE], SYSTEM: 0}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Rows that a task gives at once.
ROWS_AT_A_TIME = 1000
_BLANKS = " \t\n\x0b\x0c\r"


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: nothing said, said before, or broken off."""
    said = text.rstrip(_BLANKS)
    if not said:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if said[-1] in ".!?" else TRUNCATED


def _insertions(state: int) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Where up to ``MAX_INSERTIONS`` empty turns lead, and these turns."""
    inserted: list[tuple[str, str]] = []
    yield state, inserted
    for _ in range(MAX_INSERTIONS):
        state = ANSWER[state]
        inserted = [*inserted, (ROLES[state], "")]
        yield state, inserted


class Edit:
    """A node of the tree: some edits in a row, and the turns (role, text) that they leave."""

    __slots__ = ("before", "letters", "turns", "references")

    def __init__(self, before: Edit | None, letters: str, turns: list[tuple[str, str]]):
        self.before, self.letters, self.turns, self.references = before, letters, turns, 1
        if before:
            before.references += 1


class Repair:
    """The cheapest edits of one conversation, found turn by turn; ties go to the edits whose letters sort first.

    A survivor is the cheapest path into a state that ends with a turn of the
    input: its cost, its place among the survivors by letters, and its node.  No
    such path continues another, so places decide between longer paths too,
    without reading them again.
    """

    def __init__(self) -> None:
        self.root = Edit(None, "", [])
        self.survivors = {START: (0, 0, self.root)}
        self.deletes = 0

    def read(self, role: str, text: str, fault: str | None) -> Iterator[Edit]:
        """Take the next turn; gives the edits that have become final."""
        if fault in (BLANK, DUPLICATE):
            self.deletes += 1  # every path deletes it, so one node does for a whole row of such turns
            return
        self._delete_faulty()
        late = TRUNCATED_COST if fault else 0
        steps: dict[int, list[tuple]] = {}
        for state, (cost, place, path) in self.survivors.items():
            steps.setdefault(state, []).append((cost + COSTS[DELETE], place, DELETE, path, []))
            for at, inserted in _insertions(state):
                so_far, letters, answer = cost + COSTS[INSERT] * len(inserted) + late, INSERT * len(inserted), ANSWER[at]
                steps.setdefault(answer, []).append((so_far + COSTS[RELABEL], place, letters + RELABEL, path, [*inserted, (ROLES[answer], text)]))
                if (at, role[:1]) in NEXT:
                    steps.setdefault(NEXT[at, role[:1]], []).append((so_far + COSTS[KEEP], place, letters + KEEP, path, [*inserted, (role, text)]))
        best = {state: min(found, key=itemgetter(0, 1, 2)) for state, found in steps.items()}
        order = sorted(best, key=lambda state: best[state][1:3])
        old, self.survivors = self.survivors, {}
        for place, state in enumerate(order):
            cost, _, letters, path, turns = best[state]
            self.survivors[state] = (cost, place, Edit(path, letters, turns))
        for *_, path in old.values():
            self._release(path)
        self._drop_hopeless()
        if self.root.references == 1:
            yield from self._settle()

    def finish(self) -> tuple[int, list[Edit]]:
        """Cost of the whole repair, and the edits not given before."""
        self._delete_faulty()
        ends = [
            (cost + COSTS[INSERT] * len(inserted), place, INSERT * len(inserted), path, inserted)
            for state, (cost, place, path) in self.survivors.items()
            for at, inserted in _insertions(state)
            if at in FINAL
        ]
        cost, _, letters, path, inserted = min(ends, key=itemgetter(0, 1, 2))
        return cost, [*self._path(path), Edit(None, letters, inserted)]

    def _delete_faulty(self) -> None:
        if self.deletes:
            for state, (cost, place, path) in self.survivors.items():
                self.survivors[state] = (cost + COSTS[DELETE] * self.deletes, place, Edit(path, DELETE * self.deletes, []))
                self._release(path)
            self.deletes = 0

    def _drop_hopeless(self) -> None:
        """Drop survivors that another one beats whatever follows."""
        reached: dict[int, tuple[int, int]] = {}
        for state, (cost, place, _) in self.survivors.items():
            for at, inserted in _insertions(state):
                reached[at] = min(reached.get(at, (cost + COSTS[INSERT] * len(inserted), place)), (cost + COSTS[INSERT] * len(inserted), place))
        for state, (cost, place, path) in list(self.survivors.items()):
            if reached[state] < (cost, place) or state in BEHIND and cost > reached[ASSISTANT][0] + BEHIND[state]:
                del self.survivors[state]
                self._release(path)

    @staticmethod
    def _release(path: Edit) -> None:
        """Drop one reference, and with a node's last one the node's own."""
        path.references -= 1
        while not path.references and path.before:
            path = path.before
            path.references -= 1

    def _path(self, path: Edit) -> list[Edit]:
        """The edits of a path that are not final yet."""
        found = []
        while path is not self.root:
            found.append(path)
            path = path.before
        return found[::-1]

    def _settle(self) -> Iterator[Edit]:
        """Give the edits that all survivors share."""
        for edit in self._path(next(iter(self.survivors.values()))[2]):
            if self.root.references != 1:
                break
            self.root, edit.before = edit, None
            yield edit


@dataclass
class Findings:
    """What was wrong with a conversation, and what its repair costs."""

    faults: Counter = field(default_factory=Counter)
    illegal: int = 0
    cost: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0

    @property
    def gaps(self) -> int:
        """Missing numbers between the first turn and the last."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def see_number(self, turn: int | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1


def repair(turns: Iterable[tuple[int | None, str, str, bool]], findings: Findings) -> Iterator[Edit]:
    """The edits that repair a conversation, in order.

    ``turns`` has number, role, text and whether role and text were there
    before.  ``findings`` is complete once all edits have been taken.
    """
    search, speaker = Repair(), None
    for number, role, text, repeated in turns:
        findings.see_number(number)
        findings.illegal += speaker is not None and speaker + role[:1] not in SOUND_PAIRS
        speaker, fault = role[:1], fault_of(text, repeated)
        findings.faults[fault] += 1
        yield from search.read(role, text, fault)
    findings.cost, rest = search.finish()
    yield from rest


def in_order(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns by conversation and number, each conversation in one partition, with a mark on repeated ones.

    Turns without a number come first; those with the same number are ordered by
    role and text.  NULL roles and texts count as empty, and rows without a
    conversation are left out.  Sorting spills to disk, so no conversation has
    to fit in memory.
    """
    named = F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    rows = turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), *named)
    first = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(first) > 1)
    return marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")


def _per_conversation(ordered: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], fields: str) -> DataFrame:
    """``conv_id`` and what ``work`` gives for each conversation; it takes the turns from the stream as it needs them."""
    ddl = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {fields}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = ((key, *row) for key, own in groupby(rows, itemgetter(0)) for row in work(turn[1:] for turn in own))
        while some := list(islice(out, ROWS_AT_A_TIME)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)], schema=schema)

    return ordered.mapInArrow(run, ddl)


def repaired_turns(turns: DataFrame, **columns: str) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    ``edit`` is K for a turn as it was, R for a new role and I for an inserted
    turn.  ``columns`` names other input columns, as for :func:`in_order`.
    """

    def repaired(own: Iterator[tuple]) -> Iterator[tuple]:
        edits = repair(own, Findings())
        said = ((*turn, letter) for edit in edits for turn, letter in zip(edit.turns, edit.letters.replace(DELETE, "")))
        return ((place, *turn) for place, turn in enumerate(said))

    return _per_conversation(in_order(turns, **columns), repaired, "place long, role string, text string, edit string")


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """What was wrong with each conversation and how it is repaired cheapest.

    Returns ``conv_id``; ``gaps`` (missing turn numbers); ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault; ``illegal``
    (neighbouring turns whose roles may not follow each other); ``cost``;
    ``audit`` (the letters of all edits) and ``repaired_sha256``, of the repaired
    turns as lines of ``role:text``.  A digest can only be computed in order, so
    one task reads a whole conversation, but never holds it.
    """

    def report(own: Iterator[tuple]) -> Iterator[tuple]:
        found, audit, digest, separator = Findings(), [], hashlib.sha256(), b""
        for edit in repair(own, found):
            audit.append(edit.letters)
            for turn in edit.turns:
                digest.update(separator + ":".join(turn).encode("utf-8", "replace"))
                separator = b"\n"
        faults = (found.faults[fault] for fault in (BLANK, DUPLICATE, TRUNCATED))
        yield found.gaps, *faults, found.illegal, found.cost, "".join(audit), digest.hexdigest()

    fields = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _per_conversation(in_order(turns, **columns), report, fields)
