"""Conversation repair against all edits of short conversations, and on odd rows."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from loglens.llm import conversation_repair as cr

FORM = re.compile(r"(s?(ua)+)?")
INITIAL = {"system": "s", "user": "u", "assistant": "a", "tool": "t"}


def all_repairs(rows):
    """Every sequence of edits with at most two inserts in a row, as (cost, audit, roles)."""
    def extend(at, inserts):
        if at == len(rows) // 2:
            yield 0, "", ""
        else:
            role, flaw = rows[2 * at], rows[2 * at + 1]
            for cost, audit, roles in extend(at + 1, 0):
                yield cost + 3, "D" + audit, roles
                if flaw not in "bd":
                    extra = flaw == "t"
                    yield cost + extra, "K" + audit, role + roles
                    for new in "ua":
                        yield cost + extra + 2, "R" + audit, new + roles
        if inserts < 2:
            for cost, audit, roles in extend(at, inserts + 1):
                for new in "ua":
                    yield cost + 2, "I" + audit, new + roles
    return extend(0, 0)


def test_against_all_edits():
    alphabet = [role + flaw for role, flaw in product("sua-", "bt ")] + ["ud"]
    rng = random.Random(1)
    cases = [""] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(250)]
    for rows in cases:
        want = min(r[:2] for r in all_repairs(rows) if FORM.fullmatch(r[2]))
        assert cr.cheapest_edits(rows) == want, rows


def test_a_long_conversation_is_repaired_in_time():
    rows = "".join(random.Random(2).choices(["u ", "a ", "at", "ub", "s "], k=30_000))
    cost, audit = cr.cheapest_edits(rows)
    assert cost > 0 and sum(e != "I" for e in audit) == 30_000


def test_repaired_turns(spark):
    # Made-up chat turns with faults.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "user", " \n"),
        (1, 3, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, 0, "user", "Anyone?"), (3, None, None, None), (None, 1, "user", "A."), (None, 2, "tool", "B."),
        (4, 2, "assistant", "Second."), (4, 1, "user", "First."),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    frame = frame.selectExpr("*", "'x' AS audit", "7 AS cost")
    got = {r.conv_id: r for r in cr.repair_conversations(frame).collect()}
    assert {k: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (1, 1, 1, 2, 7, "KKDKD"),
        2: (0, 0, 0, 0, 2, "KI"),
        3: (1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 1, 2, "KR"),
        4: (0, 0, 0, 0, 0, "KK"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("user", "Anyone?"), ("assistant", "")]
    assert [t.role for t in got[None].repaired] == ["user", "assistant"]
    assert [t.text for t in got[4].repaired] == ["First.", "Second."]
    assert got[3].repaired == [] and got[1].turns == 5
    assert cr.repair_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("text, want", [("", "b"), (" \t\r\n", "b"), (" ", "t"), ("a. ", " "), ("a.b", "t")])
def test_faults(text, want):
    assert cr.fault("user", text, set()) == want
    assert cr.fault("user", text, {("user", text)}) == ("b" if want == "b" else "d")
