"""Repairing the structure of conversations with the cheapest edits.

A conversation should be empty, or an optional system turn followed by pairs of a user
and an assistant turn. Its edits form a lattice: a node says how many rows have been
read and which role must come next. Two searches by cost, one from the start and one
from the end, meet in the middle. Once they have settled everything that a cheapest
path can touch, the cheapest edits whose initials come first in order are read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.documents import map_arrow

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: What has been written: nothing, a system turn, a user turn, or whole pairs.
NOTHING, SYSTEM, USER, PAIRS = range(4)
#: Where each role initial leads from there; any other is not allowed.
_NEXT = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER,
}
_LEGAL_PAIRS = {"su", "ua", "au"}
#: Faults of a row; the first that applies counts.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", " "
_SPACE, _ENDS = " \t\n\x0b\x0c\r", ".!?"

Node = tuple[int, int]
REPAIRS = (
    "conv_id long, turns long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role:string,text:string>>"
)


def fault(role: str, text: str, seen: set) -> str:
    """The first fault of a row after the ``seen`` ones."""
    end = text.rstrip(_SPACE)
    if not end:
        return BLANK
    if (role, text) in seen:
        return DUPLICATE
    return SOUND if end[-1] in _ENDS else TRUNCATED


def _forward(rows: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Initial, cost and end of every edit at a node; ``rows`` has a role initial and a fault for each row."""
    at, state = node
    yield INSERT, COSTS[INSERT], (at, PAIRS if state == USER else USER)
    if 2 * at < len(rows):
        role, flaw = rows[2 * at : 2 * at + 2]
        yield DELETE, COSTS[DELETE], (at + 1, state)
        if flaw not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if flaw == TRUNCATED else 0
            yield REROLE, COSTS[REROLE] + extra, (at + 1, PAIRS if state == USER else USER)
            if (state, role) in _NEXT:
                yield KEEP, COSTS[KEEP] + extra, (at + 1, _NEXT[state, role])


def _backward(rows: str, node: Node) -> Iterator[tuple[int, Node]]:
    """Cost and start of every edit that ends at a node."""
    at, state = node
    for before in range(4):
        for start in ((at, before), (at - 1, before)):
            if start[0] >= 0:
                for _, cost, end in _forward(rows, start):
                    if end == node:
                        yield cost, start


class _Search:
    """A search by cost from one side; ``settled`` has the cost of each node that is done."""

    def __init__(self, starts: list[Node], steps):
        self.heap, self.steps = [(0, node) for node in sorted(starts)], steps
        self.reached, self.settled = dict.fromkeys(starts, 0), {}

    @property
    def least(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Node:
        cost, node = heappop(self.heap)
        self.settled[node] = cost
        for step, other in self.steps(node):
            if cost + step < self.reached.get(other, float("inf")):
                self.reached[other] = cost + step
                heappush(self.heap, (cost + step, other))
        return node


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, of equal ones those whose initials come first.

    Every node of a cheapest path is settled by one of the searches when the costs that
    they have reached add up to more than the best crossing.
    """
    end = len(rows) // 2
    there = _Search([(0, NOTHING)], lambda node: ((c, n) for _, c, n in _forward(rows, node)))
    back = _Search([(end, NOTHING), (end, PAIRS)], lambda node: _backward(rows, node))
    best = float("inf")
    while there.least + back.least <= best and min(there.least, back.least) < float("inf"):
        one, other = (there, back) if there.least <= back.least else (back, there)
        node = one.settle()
        best = min(best, one.settled[node] + other.reached.get(node, float("inf")))
    # Costs to the end: known behind the crossings, and from there carried back to the start.
    left = dict(back.reached)
    for node in sorted(there.settled, key=lambda n: (n[0], there.settled[n]), reverse=True):
        onward = (cost + left[n] for _, cost, n in _forward(rows, node) if n in left)
        left[node] = min(chain(onward, [left.get(node, float("inf"))]))
    node, spent, audit = (0, NOTHING), 0, []
    while left[node] or node[0] < end:
        initial, cost, node = min(
            edit for edit in _forward(rows, node) if spent + edit[1] + left.get(edit[2], float("inf")) == best
        )
        spent += cost
        audit.append(initial)
    return best, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits."""
    rows, repaired, state = iter(turns), [], NOTHING
    for edit in audit:
        role, text = next(rows) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = _NEXT[state, role[:1]]
        repaired.append((role, text))
    return repaired


def repair(turns: list[tuple[str, str]]) -> tuple:
    """Counts of faults, cost, audit and repaired turns of one conversation."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        faults.append(fault(*turn, seen))
        seen.add(turn)
    # One character for each role: any but the three that lead somewhere is the same.
    initials = [role[:1] if role[:1] in ("s", "u", "a") else "-" for role, _ in turns]
    cost, audit = cheapest_edits("".join(map("".join, zip(initials, faults))))
    illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    counts = (faults.count(flaw) for flaw in (BLANK, DUPLICATE, TRUNCATED))
    return len(turns), *counts, illegal, cost, audit, apply_edits(turns, audit)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the ``cost`` and ``audit`` of the edits, and the ``repaired`` turns.

    Turns stand in order of ``turn``, null ones first, and equal ones by role and text. A
    row is ``blank`` without a visible character, ``duplicate`` if its role and text
    stood before, and ``truncated`` if it does not end with a full stop, exclamation or
    question mark; only its first fault counts. ``illegal`` counts neighbours whose
    roles may not follow each other. Keeping a row costs nothing, another role 2, an
    empty inserted turn 2, and deleting a row 3; blank and duplicate rows must go, and a
    truncated one that stays costs 1 more. The audit has the initials of the edits.

    Roles are known by their first letter. A null role or text is taken as a space, rows
    with a null ``conv_id`` are one conversation, and extra columns are ignored.

    The result holds a conversation in one row, so one task repairs it. Spark sorts the
    rows of a task and passes them on in order: one conversation is in memory at a time.
    """
    rows = conversations.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[dict[str, list]]) -> Iterator[list[tuple]]:
        read = chain.from_iterable(zip(b["conv_id"], b["role"], b["text"]) for b in batches)
        for conv_id, turns in groupby(read, key=lambda row: row[0]):
            yield [(conv_id, *repair([turn[1:] for turn in turns]))]

    return map_arrow(rows, run, REPAIRS)
