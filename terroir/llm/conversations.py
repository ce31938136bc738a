"""Repairing the structure of conversations with the fewest changes.

A conversation should read ``system? (user assistant)+``, or be empty. Each
turn may be kept, given the role user or assistant, or deleted, and empty
turns may be inserted; the cheapest such edits are found by dynamic
programming over the roles that may come next.

Turns are shuffled once, by conversation. A first stream reads every
conversation from its end and writes, beside each turn, which edit is best for
each role before it. These few bits per turn are all that has to be
remembered, and Spark's sort spills them with the turns, so a conversation of
any length passes through a task in bounded memory. A second stream reads the
turns forwards and applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space: what a turn without text consists of.
SPACE = " \t\n\x0b\f\r"
#: What each edit costs, and a cut-off turn that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF_COST = 5

# What the turns up to some place look like.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Edits of one turn in order of preference at equal cost; I inserts a turn before it.
STEPS = ["D", "IK", "IR", "K", "R"]
#: Turns handed on at once.
ROWS = 1000


def _after(state: int, role: str) -> int | None:
    """The state after one more turn of a role, or None if it may not stand there."""
    if role == "s":
        return SYSTEM if state == NOTHING else None
    if role == "u":
        return None if state == USER else USER
    return ASSISTANT if role == "a" and state == USER else None


def _wanted(state: int) -> str:
    return "a" if state == USER else "u"


def _applied(step: str, state: int, role: str) -> int | None:
    """The state after an edited turn."""
    if step == "D":
        return state
    if step[0] == "I":
        state = _after(state, _wanted(state))
    return _after(state, role if step[-1] == "K" else _wanted(state))


@cache
def _stepped(costs: tuple[int, ...], role: str, fault: str) -> tuple[tuple[int, ...], int]:
    """From the costs of all that follows a turn, by state: those with the turn, and the packed best steps.

    Costs count from the least, so that few different ones occur and the
    results can be remembered.
    """
    steps = STEPS[:1] if fault in ("blank", "duplicate") else STEPS
    best, packed = [], 0
    for state in range(4):
        options = []
        for k, step in enumerate(steps):
            following = _applied(step, state, role)
            if following is not None:
                kept = CUT_OFF_COST if fault == "truncated" and step != "D" else 0
                options.append((sum(COSTS[c] for c in step) + kept + costs[following], k))
        cost, k = min(options)
        best.append(cost)
        packed |= k << 3 * state
    least = min(best)
    return tuple(c - least for c in best), packed


# Turns to insert at the end, by state.
_ENDINGS = {NOTHING: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
_END_COSTS = tuple(COSTS["I"] * len(_ENDINGS[s]) for s in range(4))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, if any, and ``_seen``, their number among equal ones; conversations lie whole in one partition."""
    dealt = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("_seen") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    return dealt.withColumn("_seen", seen).withColumn("fault", fault)


def _with_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from last to first, numbered downwards, with the best step for each state before them."""
    current, costs, place = object(), _END_COSTS, 0
    for batch in batches:
        places, steps = [], []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation != current:
                current, costs, place = conversation, _END_COSTS, 0
            costs, packed = _stepped(costs, (role or "")[:1], fault)
            place -= 1
            places.append(place)
            steps.append(packed)
        columns = [*batch.columns, pa.array(places, pa.int64()), pa.array(steps, pa.int32())]
        yield pa.record_batch(columns, names=[*batch.schema.names, "place", "steps"])


_ROLES = {"u": "user", "a": "assistant"}
_EDITED = "turn {turn}, role string, text string, edit string, fault string, old_role string, place bigint"


def _apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from first to last with their edits, and the inserted ones among them."""
    state, place, out = NOTHING, 0, []

    def put(conversation, turn, role: str | None, text: str | None, edit: str, fault: str, old_role: str | None) -> None:
        nonlocal place
        place += 1
        out.append((conversation, turn, role, text, edit, fault, old_role, place))

    def insert(conversation) -> None:
        nonlocal state
        role = _wanted(state)
        state = _after(state, role)
        put(conversation, None, _ROLES[role], "", "I", "", None)

    for batch in batches:
        kinds = [batch.schema.field("conv_id").type, batch.schema.field("turn").type, *[pa.string()] * 5, pa.int64()]
        names = ["conv_id", *(column.split()[0] for column in _EDITED.split(", "))]
        for part in (batch.slice(k, ROWS) for k in range(0, batch.num_rows, ROWS)):
            columns = (part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "place", "steps"))
            for conversation, turn, role, text, fault, from_end, steps in zip(*columns):
                step = STEPS[steps >> 3 * state & 7]
                if step[0] == "I":
                    insert(conversation)
                edit = step[-1]
                put(conversation, turn, _ROLES[_wanted(state)] if edit == "R" else role, text, edit, fault, role)
                state = _applied(edit, state, (role or "")[:1])
                if from_end == -1:
                    for _ in _ENDINGS[state]:
                        insert(conversation)
                    state, place = NOTHING, 0
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*out), kinds)], names=names)
            out.clear()


def repair_turns(turns: DataFrame) -> DataFrame:
    """All turns of ``conv_id``, ``turn``, ``role`` and ``text`` with the cheapest edits that mend their conversation.

    ``edit`` is K (kept), R (``role`` changed from ``old_role``), D (to be
    deleted) or I (inserted, with an empty text and no ``turn``); of equally
    cheap edits, the alphabetically first are taken. ``place`` counts the
    turns of a conversation from 1 in their order. ``fault`` is ``blank`` (no
    visible text), ``duplicate`` (role and text came before), ``truncated``
    (no end of a sentence at the end) or empty. The repaired conversations are
    the rows whose edit isn't D.

    Turns go by ``turn``, nulls first, then by role and text. A role counts by
    its first letter (s, u or a); any other, or a null one, has to be changed
    or deleted. A null text is blank, null conversation ids are one
    conversation, and other columns are left out.
    """
    kind = {f.name: f.dataType.simpleString() for f in turns.schema.fields}
    known = f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, text string, fault string, place bigint, steps int"
    last_first = [F.desc_nulls_last(c) for c in ("conv_id", "turn", "role", "text", "_seen")]
    stepped = _marked(turns).sortWithinPartitions(*last_first).drop("_seen").mapInArrow(_with_steps, known)
    edited = f"conv_id {kind['conv_id']}, {_EDITED.format(turn=kind['turn'])}"
    return stepped.sortWithinPartitions("conv_id", "place").mapInArrow(_apply_steps, edited)


class _Summary:
    """What the turns of one conversation come to, read in order."""

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.edits, self.text, self.started = bytearray(), hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str | None, edit: str, fault: str, old_role: str | None) -> None:
        counts = self.counts
        self.edits += edit.encode()
        counts["cost"] += COSTS[edit]
        if edit != "D":
            counts["cost"] += CUT_OFF_COST * (fault == "truncated")
            self.text.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            counts[fault] += 1
        initial = (old_role or "")[:1]
        counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            counts["gaps"] += 0 if self.last is None else turn - self.last - 1
            self.last = turn

    def row(self, conversation) -> tuple:
        return (conversation, *self.counts.values(), self.edits.decode(), self.text.hexdigest())


_SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(c.split()[0] for c in _SUMMARY.split(", "))]
    current, summary, kind, done = None, None, None, []

    def packed() -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        arrays = [pa.array(values, k) for values, k in zip(zip(*done), kinds)]
        done.clear()
        return pa.record_batch(arrays, names=names)

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns[:-1])):
            if summary is None or conversation != current:
                if summary:
                    done.append(summary.row(current))
                current, summary = conversation, _Summary()
            summary.add(*turn)
        if done:
            yield packed()
    if summary:
        done.append(summary.row(current))
        yield packed()


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits of :func:`repair_turns` and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault;
    ``illegal`` the neighbours whose roles may not follow each other. ``cost``
    and ``audit`` are the cost and the letters of the edits.
    ``repaired_sha256`` is the SHA-256 of the repaired turns as ``role:text``
    lines.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    # The repaired turns of a conversation lie together, in order.
    return repair_turns(turns).mapInArrow(_summaries, f"conv_id {kind}, {_SUMMARY}")
