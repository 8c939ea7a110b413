"""Repairs of conversations against a search of all edits; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from saffron.llm import repair

COLUMNS = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, letters, repaired turns) of the best repair, all prefixes of edits tried in order of cost."""
    marks = faults(rows)
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, turns = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            ends = [(cost, audit, turns)]
            while heap and heap[0][0] == cost:
                _, audit, at, turns = heapq.heappop(heap)
                if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)):
                    ends.append((cost, audit, turns))
            return min(ends)
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, turns))
            if marks[at] not in ("blank", "duplicate"):
                extra = 3 * (marks[at] == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, (*turns, (new, text))))
    return None


def test_repairs_equal_a_search_of_all_edits(spark):
    rng, talks = random.Random(5), {}
    for key in range(300):
        talks[key] = [(rng.choice(["user", "assistant", "user", "assistant", "system", " "]),
                       rng.choice(["", " \n", "Yes.", "No", f"Fine {rng.random()}!", f"So {rng.random()}?", f"And {rng.random()}"]))
                      for _ in range(rng.randrange(1, 7))]
    rows = [(key, 2 * turn, *said) for key, talk in talks.items() for turn, said in enumerate(talk)]
    got = repair.reports(repair.repaired(spark.createDataFrame(rows, COLUMNS).repartition(5))).collect()
    assert len(got) == len(talks)
    for row in got:
        talk = talks[row.conv_id]
        cost, audit, turns = cheapest(talk)
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        marks, roles = faults(talk), [r[:1] for r, _ in talk]
        assert [row.blank, row.duplicate, row.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        assert row.gaps == len(talk) - 1


def test_long_conversations_leave_as_a_stream():
    turns, mend, held = ["user", "assistant", "assistant", "user", "system"], repair.Repair(), 0
    for k in range(20000):
        list(mend.add(turns[k % 5], f"{k}.", None if k % 7 else "truncated", (k, None, False)))
        held = max(held, *(len(repair.edits_to(node)) for _, node in mend.best.values()))
    assert held < 50


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (None, None, "assistant", "Yes."), (2, 0, "", "")]
    edits = repair.repaired(spark.createDataFrame(rows, COLUMNS))
    got = {r.conv_id: r for r in repair.reports(edits).collect()}
    assert (got[1].audit, got[1].duplicate, got[1].gaps) == ("DKDI", 1, 0)
    assert got[None].audit == "IK" and got[2].audit == "D" and got[None].gaps == 0
    assert repair.repaired(edits.select("conv_id", "turn", "role", "text").limit(0)).count() == 0
