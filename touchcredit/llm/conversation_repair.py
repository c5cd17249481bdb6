"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in pairs.
Turns may be kept, given to the other speaker, deleted or inserted; dynamic programming
finds the cheapest edits. Nothing is held per conversation, however long it is:

1. Turns are dealt by conversation and sorted backwards. A task streams through them with
   the cost of finishing from each state of the pattern, and writes beside each turn its
   best edit for every state, in one byte.
2. The same partitions are sorted forwards, without another shuffle. Spark's sort spills
   what does not fit, so those bytes are on disk for a giant conversation. A second stream
   follows them from the first turn and carries out the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn adds unless it is deleted.
TRUNCATED_COST = 3

# How far a repaired conversation has come: nothing yet, or its last turn's speaker.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FINISHED = (EMPTY, ASSISTANT)

# Faults in order: the first that holds counts.
FAULTS = ("blank", "duplicate", "truncated")
_LETTERS = (KEEP, REROLE, DELETE, INSERT)
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_LEGAL_PAIRS = {"su", "ua", "au"}

_EDITS = "conv_id long, place long, edit string, cost long, turn long, given_role string, role string, text string, fault string"
_SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _fault() -> Column:
    """The first fault of a turn; ``copy`` counts equal turns so far."""
    trimmed = F.rtrim("text", F.lit(_WHITE_SPACE))
    return (
        F.when(trimmed == "", FAULTS[0])
        .when(F.col("copy") > 1, FAULTS[1])
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), FAULTS[2])
    )


def _allowed(state: int, speaker: int | None) -> bool:
    return speaker == _FOLLOWS[state] or (state, speaker) == (EMPTY, SYSTEM)


def _edit_cost(edit: str, fault: str | None) -> int:
    return COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)


def _end() -> tuple[int, ...]:
    """The cost of finishing from each state when no turns are left."""
    pair = COSTS[INSERT]
    return 0, 2 * pair, pair, 0


@lru_cache(maxsize=None)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs of finishing from each state before a turn, and its best edits in one byte.

    ``after`` holds the costs behind the turn. Edits of equal cost differ in their letter,
    so taking the least letter each time gives the least of the cheapest edit strings.
    Costs are returned relative to their minimum, which leaves few distinct tuples.
    """
    speaker = _SPEAKERS.get(initial)
    direct: list[dict[str, int]] = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + after[state]}
        if fault not in FAULTS[:2]:
            found[REROLE] = _edit_cost(REROLE, fault) + after[_FOLLOWS[state]]
            if _allowed(state, speaker):
                found[KEEP] = _edit_cost(KEEP, fault) + after[speaker]
        direct.append(found)
    least = [min(found.values()) for found in direct]
    for _ in range(3):  # no state is further than three insertions from any other
        least = [min(least[s], COSTS[INSERT] + least[_FOLLOWS[s]]) for s in range(4)]
    choices = 0
    for state, found in enumerate(direct):
        found[INSERT] = COSTS[INSERT] + least[_FOLLOWS[state]]
        letter = min(edit for edit, cost in found.items() if cost == least[state])
        choices |= _LETTERS.index(letter) << 2 * state
    return tuple(cost - min(least) for cost in least), choices


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream conversations backwards; add ``choices`` to every turn."""
    conversation, costs = (), _end()
    for batch in batches:
        choices = []
        for conv, initial, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "initial", "fault"))):
            if conv != conversation:
                conversation, costs = conv, _end()
            costs, best = best_edits(costs, initial, fault)
            choices.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(choices, pa.int16())], [*batch.schema.names, "choices"])


class _Editor:
    """Carries out the chosen edits, turn by turn, over any number of batches."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.conversation, self.state, self.place = (), EMPTY, 0

    def _add(self, edit: str, turn: int | None, given: str | None, role: str, text: str, fault: str | None) -> None:
        self.place += 1
        self.rows.append((self.conversation, self.place, edit, _edit_cost(edit, fault), turn, given, role, text, fault))

    def _insert(self) -> None:
        self.state = _FOLLOWS[self.state]
        self._add(INSERT, None, None, _ROLES[self.state], "", None)

    def finish(self) -> None:
        """Complete the last pair of the conversation at hand."""
        while self.state not in _FINISHED:
            self._insert()

    def turn(self, conversation: int | None, turn: int | None, role: str, text: str, fault: str | None, choices: int) -> None:
        if conversation != self.conversation:
            self.finish()
            self.conversation, self.state, self.place = conversation, EMPTY, 0
        while (edit := _LETTERS[choices >> 2 * self.state & 3]) == INSERT:
            self._insert()
        given = role
        if edit == REROLE:
            self.state = _FOLLOWS[self.state]
            role = _ROLES[self.state]
        elif edit == KEEP:
            self.state = _SPEAKERS[role[0]]
        self._add(edit, turn, given, role, text, fault)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        """The edits since the last call."""
        columns = list(zip(*self.rows)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _carry_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream conversations forwards and follow the choices."""
    editor, schema = _Editor(), _arrow_schema(_EDITS)
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault", "choices"))
        for row in zip(*columns):
            editor.turn(*row)
        yield editor.take(schema)
    editor.finish()
    yield editor.take(schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation (``conv_id, turn, role, text``) sound.

    One row per edit, in order of ``place``: ``edit`` (K keep, R change the speaker, D delete,
    I insert an empty turn), its ``cost``, the ``turn`` number, ``given_role``, the ``role`` and
    ``text`` it leaves, and the turn's ``fault``. The repaired conversation is every row but the
    deleted ones. Blank turns and repetitions of an earlier turn's role and text must go; a
    truncated turn, one that doesn't end in a full stop, exclamation or question mark, costs
    extra if it stays. Among equally cheap repairs, the one whose letters sort first is taken.

    Defined cases: null roles and texts are empty; turns without a number come first, and
    turns of equal number follow by role and text; rows without a ``conv_id`` make one
    conversation; an empty table gives an empty result; other columns are ignored. One
    conversation is streamed by one task, which holds one batch of it at a time.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    turns = turns.withColumn("copy", copy).withColumns({"fault": _fault(), "initial": F.left("role", F.lit(1))})
    order = ["turn", "role", "text", "copy"]
    backwards = turns.repartition("conv_id").sortWithinPartitions("conv_id", *(F.col(c).desc_nulls_last() for c in order))
    kinds = ", ".join(f"{name} {kind}" for name, kind in turns.dtypes)
    chosen = backwards.mapInArrow(_choose, f"{kinds}, choices short")
    # Partitions still hold whole conversations, so sorting them again needs no shuffle.
    forwards = chosen.sortWithinPartitions("conv_id", *(F.col(c).asc_nulls_first() for c in order))
    return forwards.mapInArrow(_carry_out, _EDITS)


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conversation: int | None):
        self.conversation = conversation
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.initial = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.lines = 0

    def add(self, edit: str, cost: int, turn: int | None, given: str | None, role: str, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault is not None:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = given[:1]
            self.illegal += self.initial is not None and self.initial + initial not in _LEGAL_PAIRS
            self.initial = initial
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        if edit != DELETE:
            self.text.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def _summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, schema = None, _arrow_schema(_SUMMARY)
    for batch in batches:
        rows = []
        names = ("conv_id", "edit", "cost", "turn", "given_role", "role", "text", "fault")
        for conversation, *edit in zip(*(batch[name].to_pylist() for name in names)):
            if summary is None or conversation != summary.conversation:
                rows += [] if summary is None else [summary.row()]
                summary = _Summary(conversation)
            summary.add(*edit)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    if summary is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(summary.row(), schema.types)], schema=schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation, what was wrong and what :func:`repair_conversations` did about it.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by fault; ``illegal`` counts neighbouring turns
    whose speakers may not follow each other, as they were given. ``audit`` joins the edits'
    letters; ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_summarize, _SUMMARY)
