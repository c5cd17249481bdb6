"""Conversation repair against a search over whole edit strings; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from touchcredit.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, copy string, initial int"
TEXTS = ["Fine.", "Sure?", "cut off", "", " \n", "Yes!\t", None]


def faults(turns):
    """The first fault of each (turn, role, text)."""
    out = []
    for i, (_, role, text) in enumerate(turns):
        words = text.strip(" \t\n\x0b\x0c\r")
        repeated = any((role, text) == turn[1:] for turn in turns[:i])
        out.append("blank" if not words else "duplicate" if repeated else "truncated" if words[-1] not in ".!?" else None)
    return out


def after(done, initial):
    """The repaired roles' state once a turn of this initial is added, if it may be."""
    return initial if done + initial in {"u", "s", "su", "ua", "au"} else None


def cheapest(turns):
    """(cost, edits, repaired lines), trying every edit and keeping the best string per state."""

    def better(found, state, candidate):
        if state is not None and (state not in found or candidate[:2] < found[state][:2]):
            found[state] = candidate

    def with_insertions(found):
        for _ in range(4):
            for state, (cost, edits, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    better(found, after(state, role[0]), (cost + 3, edits + "I", [*lines, role + ":"]))
        return found

    best = with_insertions({"": (0, "", [])})
    for (_, role, text), fault in zip(turns, faults(turns)):
        found = {}
        for state, (cost, edits, lines) in best.items():
            better(found, state, (cost + 4, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault else 0
            better(found, after(state, role[:1]) if role else None, (cost + extra, edits + "K", [*lines, f"{role}:{text}"]))
            for new in ("user", "assistant"):
                better(found, after(state, new[0]), (cost + extra + 3, edits + "R", [*lines, f"{new}:{text}"]))
        best = with_insertions(found)
    return min((best[state] for state in ("", "a") if state in best), key=lambda found: found[:2])


def expected(turns):
    turns = sorted(
        ((turn, role or "", text or "") for turn, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])
    )
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults(turns).count(fault) for fault in repair.FAULTS]
    cost, edits, lines = cheapest(turns)
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    made = {
        conv: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))]
        for conv in range(150)
    }
    made[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    made[900] = [(0, "assistant", "word " * 200_000 + "."), (0, "assistant", "word " * 200_000 + ".")]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(conv, *turn, "x", 1) for conv, turns in conversations.items() for turn in turns]
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {row[0]: tuple(row[1:]) for row in repair.summarize_repairs(edits).collect()}
    assert got == {conv: expected(turns) for conv, turns in conversations.items()}


def test_one_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        turns = [(i, "user" if i % 5 else "assistant", f"Turn {i % 90}" + "." * (i % 3)) for i in range(300)]
        data = spark.createDataFrame([(1, *turn, "x", 1) for turn in turns], SCHEMA)
        got = repair.summarize_repairs(repair.repair_conversations(data)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [tuple(row[1:]) for row in got] == [expected(turns)]


def test_edits_hold_the_repaired_turns(spark):
    data = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 1), (1, 1, "user", "Hello.", "x", 1)], SCHEMA)
    edits = repair.repair_conversations(data).orderBy("place").collect()
    assert [(row.edit, row.given_role, row.role, row.text) for row in edits] == [("K", "user", "user", "Hi."), ("R", "user", "assistant", "Hello.")]
    assert repair.repair_conversations(data.limit(0)).count() == 0
