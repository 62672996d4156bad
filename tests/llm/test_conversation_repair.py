"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tablewash.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string, conversation string"
BLANK = r"[\x20\x09-\x0D]"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def made_up_turns(seed: int, conversations: int) -> list[tuple]:
    """Turns made up for the test, deliberately full of faults."""
    pick = np.random.default_rng(seed)
    choose = lambda *values: values[pick.integers(len(values))]
    rows = []
    for conv in range(conversations):
        for place in range(pick.integers(1, 7)):
            role = choose("user", "assistant", "user", "assistant", "system", "tool", "", None)
            text = choose("Yes.", "No!", "Why?\n ", "Then it", "Well.", "", " \t", None, "é.", "end. ", "a. b")
            turn = choose(place, place, place, place * 2, None)
            rows.append((None if conv == 3 else conv * 2**54 + 1, turn, role, text, 1, "x", "y"))
    return rows


def plain_repair(turns: list[tuple]) -> tuple:
    """Try all edits of one conversation, given as (turn, role, text)."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        said = re.sub(f"{BLANK}+\\Z", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def ways(i: int, roles: str, inserted: int):
        """(cost, audit, repaired) of every way to go on from turn ``i`` after these initials."""
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield 0, "", ()
        options = [("I", r, "", 0) for r in ("user", "assistant")] if inserted < 2 else []
        if i < len(turns):
            _, role, text = turns[i]
            options.append(("D", None, None, 0))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] == "truncated" else 0
                options += [("K", role, text, extra)] if role[:1] in tuple("sua") else []
                options += [("R", r, text, extra) for r in ("user", "assistant")]
        for edit, role, text, extra in options:
            line = () if role is None else (f"{role}:{text}",)
            after = roles + (role or "")[:1]
            for cost, audit, rest in best(i + (edit != "I"), re.sub("(ua)+", "ua", after), inserted + 1 if edit == "I" else 0):
                yield cost + COSTS[edit] + extra, edit + audit, line + rest

    memory = {}

    def best(i, roles, inserted):
        key = i, roles, inserted
        if key not in memory:
            memory[key] = sorted(ways(*key))[:1]
        return memory[key]

    (cost, audit, lines), *_ = best(0, "", 0)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_are_the_cheapest(spark, batch):
    rows = made_up_turns(5, 250)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
        report = {r[0]: tuple(r)[1:] for r in report_repairs(turns).collect()}
        edits = repair_conversations(turns).orderBy("place").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    by_conversation = {}
    for conv, turn, role, text, *_ in rows:
        by_conversation.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert report == {conv: plain_repair(turns) for conv, turns in by_conversation.items()}
    for conv, row in report.items():
        mine = [e for e in edits if e["conv_id"] == conv]
        lines = "\n".join(f"{e['new_role']}:{e['text']}" for e in mine if e["edit"] != "D")
        assert "".join(e["edit"] for e in mine) == row[-2] and hashlib.sha256(lines.encode()).hexdigest() == row[-1]


def test_one_long_conversation_and_none(spark):
    turns = spark.range(60_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    (row,) = report_repairs(turns.where("turn != 30000")).collect()
    assert (row["gaps"], row["illegal"], row["cost"], len(row["audit"])) == (1, 1, 3, 60_000)
    assert report_repairs(turns.where("turn < 0")).collect() == [] == repair_conversations(turns.where("turn < 0")).collect()


def test_conversations_are_dealt_out_once(spark):
    plan = report_repairs(spark.createDataFrame(made_up_turns(1, 3), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan
