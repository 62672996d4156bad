"""Repair the structure of conversations with the fewest edits.

A sound conversation opens with at most one system turn, then user and assistant take
turns, and the assistant has the last word. Turns are kept, given another role, deleted, or
inserted with empty text. Blank turns and repeats must go, and keeping a turn that breaks
off in mid-sentence has a price, as training on it does harm.

What is cheapest follows from a small table of costs: for every state that a conversation
can be in before a turn, the least cost of mending the rest. Turns are dealt out by
conversation and sorted, and ``mapInPandas`` streams them twice. The first stream runs from
the last turn to the first, carries the table across batches and notes for each turn the
best edit in every state: two bits for each of four states. These notes travel in the rows,
so Spark's sort spills them with the turns while it puts them back in order. The second
stream follows the notes. No conversation is ever held in memory, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("", "blank", "duplicate", "truncated")
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States by what came last: nothing, the system turn, a user turn, an assistant turn.
OPEN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The state after a turn whose role has this initial, where such a turn may follow.
FOLLOWS = {
    "s": {OPEN: AFTER_SYSTEM},
    "u": {OPEN: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
}
# The state after the one turn, user or assistant, that may be put in or made by a new role.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
NEW_ROLE = ("user", "user", "assistant", "user")
# In this order the first of equally cheap edits is taken.
EDITS = "DIKR"
NEVER = 10**6

Costs = tuple[int, ...]


def with_insertions(costs: list[int]) -> Costs:
    """Costs where turns may also be put in; two in a row are the most that can help."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END_COSTS = with_insertions([0, NEVER, NEVER, 0])


def best_edits(initial: str, fault: int, later: Costs) -> tuple[Costs, int]:
    """Costs before a turn, less the lowest of them, and its best edit in every state.

    ``later`` are the costs after the turn. Two bits per state name the edit.
    """
    options = []
    for state in range(4):
        delete = DELETE_COST + later[state]
        keep = rerole = NEVER
        if FAULTS[fault] not in ("blank", "duplicate"):
            price = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
            rerole = price + REROLE_COST + later[NEXT[state]]
            if state in FOLLOWS.get(initial, ()):
                keep = price + later[FOLLOWS[initial][state]]
        options.append((delete, keep, rerole))
    costs = with_insertions([min(some) for some in options])
    notes = 0
    for state, (delete, keep, rerole) in enumerate(options):
        insert = INSERT_COST + costs[NEXT[state]]
        notes |= (delete, insert, keep, rerole).index(costs[state]) << 2 * state
    low = min(costs)
    return tuple(cost - low for cost in costs), notes


def _add_notes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First stream: turns from last to first, each with its best edits."""
    current, costs, known = object(), END_COSTS, {}
    for part in parts:
        notes = []
        for conversation, role, fault in zip(part["conversation"], part["role"], part["fault"]):
            if conversation != current:
                current, costs = conversation, END_COSTS
            turn = role[:1], fault, costs
            if turn not in known:
                known[turn] = best_edits(*turn)
            costs, note = known[turn]
            notes.append(note)
        yield part.assign(notes=notes)


def _edited(parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Second stream: ``(conversation, turn, role, text, fault, edit, new role)`` in order."""
    current, state = object(), OPEN
    for part in parts:
        columns = (part[c] for c in ("conversation", "turn", "role", "text", "fault", "notes"))
        for conversation, turn, role, text, fault, notes in zip(*columns):
            if conversation != current:
                while state in (AFTER_SYSTEM, AFTER_USER):
                    yield current, None, None, "", 0, "I", NEW_ROLE[state]
                    state = NEXT[state]
                current, state = conversation, OPEN
            while (edit := EDITS[notes >> 2 * state & 3]) == "I":
                yield conversation, None, None, "", 0, "I", NEW_ROLE[state]
                state = NEXT[state]
            if edit == "D":
                yield conversation, turn, role, text, fault, "D", None
            elif edit == "K":
                yield conversation, turn, role, text, fault, "K", role
                state = FOLLOWS[role[0]][state]
            else:
                yield conversation, turn, role, text, fault, "R", NEW_ROLE[state]
                state = NEXT[state]
    while state in (AFTER_SYSTEM, AFTER_USER):
        yield current, None, None, "", 0, "I", NEW_ROLE[state]
        state = NEXT[state]


def _stream(
    turns: DataFrame, columns: tuple[str, str, str, str], follow: Callable[[Iterator[tuple]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    conversation, turn, role, text = columns
    said = F.rtrim("text", F.lit(BLANKS))
    words = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = (
        turns.select(
            F.col(conversation).cast("string").alias("conversation"),
            F.col(turn).cast("long").alias("turn"),
            F.coalesce(F.col(role), F.lit(" ")).alias("role"),
            F.coalesce(F.col(text), F.lit(" ")).alias("text"),
        )
        .repartition("conversation")
        .withColumn("nth", F.row_number().over(words))
        .withColumn(
            "fault",
            F.when(said == "", 1).when(F.col("nth") > 1, 2).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0),
        )
    )
    # The copies of a turn are numbered, so both streams see equal turns in the same order.
    places = ["turn", "role", "text", "nth"]
    last_first = marked.sortWithinPartitions("conversation", *[F.desc_nulls_last(c) for c in places])
    noted = last_first.withColumn("turn", F.col("turn").cast("string")).mapInPandas(
        _add_notes, "conversation string, turn string, role string, text string, nth int, fault int, notes int"
    )
    in_order = noted.sortWithinPartitions(
        "conversation", F.asc_nulls_first(F.col("turn").cast("long")), *[F.asc(c) for c in places[1:]]
    )
    followed = in_order.mapInPandas(lambda parts: follow(_edited(parts)), f"conversation string, {schema}")
    names = [c for c in followed.columns if c != "conversation"]
    return followed.select(F.col("conversation").cast(turns.schema[conversation].dataType).alias(conversation), *names)


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """All turns with their edits: the conversation, ``place, turn, role, text, fault, edit, new_role``.

    ``place`` counts the rows of a conversation from 1. ``edit`` is ``K`` for kept, ``R`` for
    a new role, ``D`` for deleted and ``I`` for inserted, and rows other than ``D`` are the
    sound conversation, with ``new_role``. ``fault`` is ``blank``, ``duplicate`` (role and
    text came earlier), ``truncated`` (no full stop, exclamation or question mark at the
    end) or empty.

    Turns are taken by their number, nulls first, and by role and text where numbers repeat.
    A null role or text is read as one space, and rows with a null conversation form one.
    Other columns are ignored, and an empty table gives an empty result. Each conversation is
    streamed by one task, in order and in bounded memory.
    """

    def rows(edited: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "place", "turn", "role", "text", "fault", "edit", "new_role"]
        found, current, place = [], object(), 0
        for conversation, turn, role, text, fault, edit, new_role in edited:
            place = place + 1 if conversation == current else 1
            current = conversation
            found.append((conversation, place, turn, role, text, FAULTS[fault], edit, new_role))
            if len(found) == 5_000:
                yield pd.DataFrame(found, columns=names, dtype=object)
                found = []
        yield pd.DataFrame(found, columns=names, dtype=object)

    columns = (conversation_column, turn_column, role_column, text_column)
    schema = "place long, turn string, role string, text string, fault string, edit string, new_role string"
    return _stream(turns, columns, rows, schema).withColumn("turn", F.col("turn").cast("long"))


class _Summary:
    """What is reported about one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = [0] * len(FAULTS)
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.started = False

    def add(self, turn: str | None, role: str | None, text: str, fault: int, edit: str, new_role: str | None) -> None:
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = self.first or turn
                self.last = turn
                self.numbers += 1
            self.faults[fault] += 1
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
        self.audit.append(edit)
        self.cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
            self.digest.update(f"{chr(10) if self.started else ''}{new_role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def report_repairs(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: what is wrong with it, and how ``repair_conversations`` mends it.

    ``gaps`` counts missing turn numbers between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns by fault, and ``illegal`` neighbours whose roles
    may not follow each other. ``cost`` is the price of all edits, ``audit`` their letters in
    order, and ``repaired_sha256`` the digest of the sound conversation, a line
    ``role:text`` for each turn.
    """

    def rows(edited: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        found, current, summary = [], None, None
        for conversation, *turn in edited:
            if summary is None or conversation != current:
                if summary is not None:
                    found.append((current, *summary.row()))
                current, summary = conversation, _Summary()
            summary.add(*turn)
            if len(found) == 5_000:
                yield pd.DataFrame(found, columns=names)
                found = []
        if summary is not None:
            found.append((current, *summary.row()))
        yield pd.DataFrame(found, columns=names)

    columns = (conversation_column, turn_column, role_column, text_column)
    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _stream(turns, columns, rows, schema)
