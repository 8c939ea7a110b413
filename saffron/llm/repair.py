"""Conversations with broken structure, mended by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, ending with an assistant.  Rows that are blank or
repeat an earlier one must go; others may be kept, deleted or given another role,
and empty turns may be inserted.  Of equally cheap repairs the one whose edits, as
letters, come first in ASCII order is taken.

The search is a Viterbi pass over four states: what the repaired turns so far end
with.  Each state's survivor is a node of a tree that points back to the edits
before it.  Branches without survivors are dropped, and once all survivors share
an ancestor, the edits up to it are final and leave the task.  So a conversation is
read as a stream, of any length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
START, SYSTEM, USER, ASSISTANT = range(4)
# States in which a turn of each role may follow, and the state it leads to.
FOLLOWS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
NAMES = {"u": "user", "a": "assistant"}
# What it costs at most to go on from the first state as if it were the second.
DETOUR = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))
EDITS = "place long, edit string, cost int, role string, text string, turn long, fault string, misplaced boolean"


class Node:
    """One edit of a possible repair, after those of its parent."""

    __slots__ = ("children", "cost", "edit", "parent", "row", "survives", "turn")

    def __init__(self, parent: Node | None = None, edit: str = "", cost: int = 0, turn: tuple = (), row: tuple = ()) -> None:
        self.parent, self.edit, self.cost, self.turn, self.row = parent, edit, cost, turn, row
        self.children: list[Node] = []
        self.survives = False

    def drop(self) -> None:
        """Take the node, and parents that only it kept, out of the tree."""
        node = self
        while node.parent and not node.children and not node.survives:
            node.parent.children.remove(node)
            node = node.parent


def edits_to(node: Node) -> str:
    """The edits that are not final yet, up to ``node``."""
    found = []
    while node.parent:
        found.append(node.edit)
        node = node.parent
    return "".join(reversed(found))


class Repair:
    """The cheapest edits of one conversation, row by row."""

    def __init__(self) -> None:
        self.root = Node()
        self.best: dict[int, tuple[int, Node]] = {START: (0, self.root)}
        self.survivors = [self.root]

    def _offer(self, best: dict, state: int, total: int, node: Node) -> None:
        """Let ``node`` stand for ``state`` if it is cheaper, or as cheap and first in order."""
        if state in best:
            other, rival = best[state]
            if total > other or (total == other and edits_to(node) >= edits_to(rival)):
                return
        best[state] = total, node

    def _insert(self) -> None:
        for role in "ua":
            before, after = FOLLOWS[role]
            for state in before:
                if state in self.best:
                    total, node = self.best[state]
                    self._offer(self.best, after, total + INSERT, Node(node, "I", INSERT, (NAMES[role], "")))

    def _settle(self, best: dict[int, tuple[int, Node]]) -> Iterator[Node]:
        """Take over the new survivors and yield the edits that all of them share."""
        for node in self.survivors:
            node.survives = False
        old = self.survivors
        self.best = {state: (total, node) for state, (total, node) in best.items()
                     if all(total <= other + DETOUR[via][state] for via, (other, _) in best.items())}
        self.survivors = [node for _, node in self.best.values()]
        for node in self.survivors:
            node.survives = True
            while node.parent and node not in node.parent.children:
                node.parent.children.append(node)
                node = node.parent
        for node in old:
            node.drop()
        while len(self.root.children) == 1 and not self.root.survives:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def add(self, role: str, text: str, fault: str | None, row: tuple) -> Iterator[Node]:
        """Read one row; yields edits that have become final."""
        self._insert()
        best: dict[int, tuple[int, Node]] = {}
        for state, (total, node) in self.best.items():
            self._offer(best, state, total + DELETE, Node(node, "D", DELETE, (), row))
            if fault in ("blank", "duplicate"):
                continue
            extra = CUT_OFF if fault == "truncated" else 0
            for to, (before, after) in FOLLOWS.items():
                if state in before and role[:1] == to:
                    self._offer(best, after, total + extra, Node(node, "K", extra, (role, text), row))
                elif state in before and to in NAMES:
                    self._offer(best, after, total + REROLE + extra, Node(node, "R", REROLE + extra, (NAMES[to], text), row))
        yield from self._settle(best)

    def end(self) -> Iterator[Node]:
        """Yield the edits that are left when the conversation is over."""
        self._insert()
        last: dict[int, tuple[int, Node]] = {}
        for state in (START, ASSISTANT):
            if state in self.best:
                self._offer(last, START, *self.best[state])
        yield from self._settle(last)


def _mended(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of one conversation as rows of EDITS."""
    repair, before, place = Repair(), None, 0

    def told(nodes: Iterator[Node]) -> Iterator[tuple]:
        nonlocal place
        for node in nodes:
            yield place, node.edit, node.cost, *(node.turn or (None, None)), *(node.row or (None, None, False))
            place += 1

    for _, turn, role, text, fault in rows:
        pair, before = None if before is None else before + role[:1], role[:1]
        yield from told(repair.add(role, text, fault, (turn, fault, pair not in (None, "su", "ua", "au"))))
    yield from told(repair.end())


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pd.DataFrame(part, columns=columns, dtype=object)
            part = []
    yield pd.DataFrame(part, columns=columns, dtype=object)


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in frame), strict=True)


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Return one row for each edit of each conversation, in order.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted), ``role``
    and ``text`` are the repaired turn, null where deleted.  Edits of a row carry
    its ``turn``, its first ``fault`` (blank, duplicate, truncated or null) and
    whether it was ``misplaced``: its role may not follow that of the row before.

    Rows are taken by ``turn``, nulls first, and equal ones by role and text.
    Null roles and texts count as empty.  Other columns are left out.  All
    rows of a conversation are read by one task, as a stream.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), *(
        F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((role, "role"), (text, "text"))))
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
    said = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(said == "", "blank").when(seen > 1, "duplicate").when(~F.substring(said, -1, 1).isin(*".!?"), "truncated")
    rows = rows.repartition("key").withColumn("fault", fault).sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((one, *edit) for one, own in groupby(_rows(frames), itemgetter(0)) for edit in _mended(own))
        return _frames(found, names)

    schema = f"`{key}` {dict(rows.dtypes)['key']}, {EDITS}"
    names = [key, *(c.split()[0] for c in EDITS.split(", "))]
    return rows.mapInPandas(search, schema)


def reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired``: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last.  The digest is the SHA-256 of the repaired turns as ``role:text``
    lines.  Expects the edits as ``repaired`` returns them, each conversation
    in one piece and in order.
    """
    key = edits.columns[0]

    def told(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames((_report(one, own) for one, own in groupby(_rows(frames), itemgetter(0))), names)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = [key, *counts, "audit", "repaired_sha256"]
    schema = f"`{key}` {dict(edits.dtypes)[key]}, " + "".join(f"{c} long, " for c in counts) + "audit string, repaired_sha256 string"
    return edits.mapInPandas(told, schema)


def _report(key: object, edits: Iterable[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    digest, lines, cost, illegal, audit = sha256(), 0, 0, 0, []
    first, last, turns = None, None, 0
    for _, _, edit, price, role, text, turn, fault, misplaced in edits:
        cost, illegal = cost + price, illegal + misplaced
        audit.append(edit)
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != "D":
            digest.update(f"{'\n' * (lines > 0)}{role}:{text}".encode())
            lines += 1
    gaps = 0 if first is None else last - first + 1 - turns
    return key, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
