"""Repair of broken conversations with the fewest changes.

A good conversation has at most one system turn, first, and then user and
assistant turns in alternation, ending with the assistant; or no turn at all.
Rows with faults are kept, given another role or deleted, and missing turns are
inserted, at the least total cost.

The cheapest edits come from a Viterbi search over the roles that may follow.
The best ways to reach each role form a tree of steps back to the start.  A step
counts the steps and open ways that build on it; as soon as all open ways share
their first steps, these are final and go out.  So a conversation of any length
is repaired while its rows stream by, and only steps still in doubt are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What the roles so far end with, and what each next role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_NEEDED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
_LEGAL = {"su", "ua", "au"}
_FAULTS = ("blank", "duplicate", "truncated")
# How much cheaper one way must be for another to have no chance: the most that it takes to go on like the other.
_HOPELESS = [(START, ASSISTANT, 3), (START, USER, 5), (SYSTEM, ASSISTANT, 0), (SYSTEM, USER, 2),
             (USER, ASSISTANT, 2), (ASSISTANT, USER, 2)]


class Edit(NamedTuple):
    """One step of a repair: K(eep), R(erole), D(elete) or I(nsert), with the turn it leaves,
    the row's fault and the role it had."""

    letter: str
    cost: int
    turn: int | None
    role: str | None
    text: str | None
    fault: str | None = None
    was: str | None = None


class _Step:
    """A step of the tree; ``uses`` counts the steps and open ways on it."""

    __slots__ = ("before", "edit", "uses")

    def __init__(self, before: _Step | None, edit: Edit | None):
        self.before, self.edit, self.uses = before, edit, 0
        if before is not None:
            before.uses += 1


class Repair:
    """The search for one conversation: ``add`` its rows in order, then ``end``.
    Both return the edits that became final."""

    def __init__(self) -> None:
        self.root = _Step(None, None)
        self.root.uses = 1
        self.ways: dict[int, tuple[int, _Step]] = {START: (0, self.root)}

    def _letters(self, step: _Step) -> str:
        out = []
        while step is not self.root:
            out.append(step.edit.letter)
            step = step.before
        return "".join(reversed(out))

    def _offer(self, ways: dict, state: int, cost: int, before: _Step, edit: Edit) -> bool:
        """Take a way to ``state`` if it is the cheapest, or the first by its
        edits' letters among the cheapest: all edits still in doubt are compared."""
        known = ways.get(state)
        if known and (cost > known[0] or cost == known[0]
                      and self._letters(before) + edit.letter >= self._letters(known[1])):
            return False
        step = _Step(before, edit)
        step.uses += 1
        ways[state] = (cost, step)
        if known:
            self._drop(known[1])
        return True

    def _drop(self, step: _Step) -> None:
        step.uses -= 1
        while not step.uses and step.before is not None:
            step = step.before
            step.uses -= 1

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, step) in list(self.ways.items()):
                role = _NEEDED[state]
                changed |= self._offer(self.ways, _NEXT[state, role[0]], cost + 2, step, Edit("I", 2, None, role, ""))

    def _final(self) -> list[Edit]:
        if self.root.uses > 1:
            return []
        path, step = [], next(iter(self.ways.values()))[1]
        while step is not self.root:
            path.append(step)
            step = step.before
        out = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            out.append(self.root.edit)
            self.root.before = None
        return out

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None) -> list[Edit]:
        """``fault``: blank, duplicate (both must go), truncated (costs 1 if kept) or None."""
        self._insert()
        ways: dict[int, tuple[int, _Step]] = {}
        extra = int(fault == "truncated")
        for state, (cost, step) in self.ways.items():
            self._offer(ways, state, cost + 3, step, Edit("D", 3, turn, None, None, fault, role))
            if fault in ("blank", "duplicate"):
                continue
            kept = _NEXT.get((state, (role or "")[:1]))
            if kept is not None:
                self._offer(ways, kept, cost + extra, step, Edit("K", extra, turn, role, text, fault, role))
            new = _NEEDED[state]
            self._offer(ways, _NEXT[state, new[0]], cost + 2 + extra, step, Edit("R", 2 + extra, turn, new, text, fault, role))
        for _, step in self.ways.values():
            self._drop(step)
        for state, other, gap in _HOPELESS:
            if state in ways and other in ways and ways[state][0] > ways[other][0] + gap:
                self._drop(ways.pop(state)[1])
        self.ways = ways
        return self._final()

    def end(self) -> list[Edit]:
        self._insert()
        good = [(self.ways[s][0], self._letters(self.ways[s][1]), s) for s in (START, ASSISTANT) if s in self.ways]
        out, step = [], self.ways[min(good)[2]][1]
        while step is not self.root:
            out.append(step.edit)
            step = step.before
        return out[::-1]


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations whole and in order within partitions, with each row's first
    fault.  Repeats are found with a window over equal rows, which are few."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    has_text = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(order[0])
    marked = (rows.select("conv_id", F.col("turn").cast("long"), "role", "text")
              .withColumn("copy", F.row_number().over(same))
              .withColumn("fault", F.when(~has_text, "blank").when(F.col("copy") > 1, "duplicate")
                          .when(~last.isin(".", "!", "?"), "truncated")))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", *order, "copy").drop("copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row as (starts a conversation, conv_id, turn, role, text, fault)."""
    current: object = batches  # equal to no id
    for batch in batches:
        for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
            yield (conv != current, conv, *row)
            current = conv


def repaired_turns(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``rows`` have conv_id, turn, role and text; other columns are ignored.  Rows
    go by turn (NULL first), then role and text.  A row is blank without any
    character but white space, a duplicate if an earlier row has its role and
    text, and truncated if it does not end in ``.``, ``!`` or ``?``; the first of
    these that fits is its fault.  Blank and duplicate rows are deleted.  A NULL
    role fits nowhere, so such a row gets another or goes.

    Returns ``conv_id, place`` (from 0), ``edit`` (K, R, D or I), ``cost``,
    ``turn, role, text``, the row's ``fault`` and the role it had (``was``).
    Keeping costs 0, a new role 2, deleting 3,
    inserting an empty turn 2, and a truncated row that stays 1 more.  Of equally
    cheap repairs that whose edits come first in the alphabet is taken.  An empty
    table gives no rows.
    """
    names = ["conv_id", "place", "edit", "cost", "turn", "role", "text", "fault", "was"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        conv, repair, place = None, None, 0

        def take(edits: list[Edit]) -> None:
            nonlocal place
            for edit in edits:
                ready.append((conv, place, *edit))
                place += 1

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*ready), kinds)]
            ready.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        for new, *row in _conversations(batches):
            if new:
                if repair:
                    take(repair.end())
                conv, repair, place = row[0], Repair(), 0
            take(repair.add(*row[1:]))
            if len(ready) >= 4096:
                yield packed()
        if repair:
            take(repair.end())
        if ready:
            yield packed()

    key = "string" if rows.schema["conv_id"].dataType.simpleString() == "string" else "long"
    kinds = [pa.string() if key == "string" else pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
             *[pa.string()] * 4]
    return _in_order(rows).mapInArrow(run, f"conv_id {key}, place long, edit string, cost long, turn long, "
                                           "role string, text string, fault string, was string")


class _Report:
    """Sums up one conversation from its edits, which come in order."""

    def __init__(self, conv: object):
        self.conv, self.cost, self.letters, self.illegal = conv, 0, [], 0
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.first, self.turn, self.turns, self.before = None, None, 0, None
        self.hash, self.join = hashlib.sha256(), b""

    def add(self, edit: Edit) -> None:
        self.cost += edit.cost
        self.letters.append(edit.letter)
        if edit.letter != "D":
            self.hash.update(self.join + f"{edit.role}:{edit.text}".encode())
            self.join = b"\n"
        if edit.letter == "I":
            return
        if edit.fault:
            self.faults[edit.fault] += 1
        if edit.turn is not None and (not self.turns or edit.turn != self.turn):
            self.first = edit.turn if not self.turns else self.first
            self.turn, self.turns = edit.turn, self.turns + 1
        initial = (edit.was or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in _LEGAL
        self.before = initial

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters),
                self.hash.hexdigest())


def conversation_reports(rows: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, and its repair in short.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours (roles that may
    not follow each other), the repair's ``cost``, ``audit`` (its edits' letters)
    and ``repaired_sha256`` of the repaired ``role:text`` lines.  Rows and faults
    are as in ``repaired_turns``.
    """
    edits = repaired_turns(rows)
    key = dict(edits.dtypes)["conv_id"]
    names = ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.string() if key == "string" else pa.int64(), *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(done: list[_Report]) -> pa.RecordBatch:
            columns = list(zip(*(one.row() for one in done))) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        report = None
        for batch in batches:
            done = []
            for conv, place, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    done += [report] if report else []
                    report = _Report(conv)
                report.add(Edit(*edit))
            yield packed(done)
        yield packed([report] if report else [])

    return edits.mapInArrow(run, f"conv_id {key}, gaps long, " + ", ".join(f"{f} long" for f in _FAULTS)
                            + ", illegal long, cost long, audit string, repaired_sha256 string")
