"""Repair the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user and an assistant
message.  Turns stream through two sorted passes.  The first reads every conversation from its end and notes
for each turn, in one byte, the best edit for every state that the turns before it may leave.  The second reads
from the start and follows these notes.  Only four costs are carried from row to row and batch to batch; the
notes travel with the rows through Spark's sort, which spills, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that breaks ties
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing so far, after a system message, after a user message, after an assistant message.
_KEPT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_ADDED = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]  # role that may come next, and its state
_AT_END = [0, 2 * COSTS[INSERT], COSTS[INSERT], 0]  # cost of a sound end from each state
_FOLLOWS = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"

_NOTED = "key string, turn {turn}, role string, text string, fault string, copy int, notes int"
_EDITED = "key string, step bigint, edit string, turn {turn}, role string, text string, old_role string, fault string"


def first_fault(text: Column, seen_before: Column) -> Column:
    """The first fault of a message: blank, duplicate, truncated, or null if it has none."""
    last = F.substring(F.regexp_replace(text, f"[{_SPACE}]+$", ""), -1, 1)
    return (
        F.when(last == "", BLANK).when(seen_before, DUPLICATE).when(~last.isin(*".!?"), TRUNCATED)
    )


def _choose(role: str, fault: str | None, after: list[int]) -> tuple[list[int], int]:
    """Cost from each state on, given the costs after this message, and the best edits packed in a byte."""
    options: list[dict[str, int]] = []
    for state in range(4):
        costs = {DELETE: COSTS[DELETE] + after[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            costs[REROLE] = COSTS[REROLE] + extra + after[_ADDED[state][1]]
            if role[:1] in _KEPT[state]:
                costs[KEEP] = COSTS[KEEP] + extra + after[_KEPT[state][role[:1]]]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(2):  # at most two inserted messages lead to any other state
        best = [min(best[state], COSTS[INSERT] + best[_ADDED[state][1]]) for state in range(4)]
    notes = 0
    for state, costs in enumerate(options):
        costs[INSERT] = COSTS[INSERT] + best[_ADDED[state][1]]
        edit = min(edit for edit, cost in costs.items() if cost == best[state])
        notes |= "DIKR".index(edit) << 2 * state
    return best, notes


def _note(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the best edits of every message to conversations that are read from the end."""
    conversation, after = None, _AT_END
    for frame in frames:
        notes = []
        for key, role, fault in zip(frame["key"], frame["role"], frame["fault"]):
            if key != conversation:
                conversation, after = key, _AT_END
            after, note = _choose(role, fault, after)
            notes.append(note)
        yield frame.assign(notes=notes)


def _edit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the notes from the start of every conversation: one row for each edit."""
    columns = ["key", "step", "edit", "turn", "role", "text", "old_role", "fault"]
    key, state, step = None, 0, 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, step
        role, state = _ADDED[state]
        out.append((key, step, INSERT, None, role, "", None, None))
        step += 1

    def finish() -> None:
        while _AT_END[state]:
            insert()

    for frame in frames:
        rows = zip(*(frame[c] for c in ("key", "turn", "role", "text", "fault", "notes")))
        for here, turn, role, text, fault, notes in rows:
            if here != key:
                finish()
                key, state, step = here, 0, 0
            while (edit := "DIKR"[notes >> 2 * state & 3]) == INSERT:
                insert()
            new = role
            if edit == KEEP:
                state = _KEPT[state][role[:1]]
            elif edit == REROLE:
                new, state = _ADDED[state]
            out.append((key, step, edit, turn, new, text, role, fault))
            step += 1
        yield pd.DataFrame(out, columns=columns)
        out = []
    finish()
    yield pd.DataFrame(out, columns=columns)


def _key() -> Column:
    """The conversation's id as exact text, empty for rows without one."""
    return F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key")


def _conversation(kind: str) -> Column:
    return F.nullif(F.col("key"), F.lit("")).cast(kind).alias("conv_id")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of ``messages`` a sound structure.

    ``messages`` has conv_id, turn, role and text.  Returns one row per edit in the order of ``step``: edit
    (K keep, R change the role, D delete, I insert an empty message), turn, the new role, text, old_role and
    the message's first fault.  Blank messages and repeats of an earlier message of the same conversation are
    always deleted; a truncated message that stays costs 1.  Among equally cheap repairs the one whose edits
    come first in ASCII order is taken.

    Messages follow by turn (nulls first), then by role and text.  A null role or text is one space, so the
    role must change and the text is blank.  Messages without conv_id form one conversation.  An empty table
    gives no rows, and extra columns are ignored.
    """
    turn = messages.schema["turn"].dataType.simpleString()
    rows = messages.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("copy", F.row_number().over(equal))
    rows = rows.withColumn("fault", first_fault(F.col("text"), F.col("copy") > 1))
    rows = rows.select(_key(), "turn", "role", "text", "fault", "copy").repartition("key")
    down = [F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("copy")]
    noted = rows.sortWithinPartitions("key", *down).mapInPandas(_note, _NOTED.format(turn=turn))
    # Every conversation is still whole in its partition, so the second pass needs no shuffle.
    up = [F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    edited = noted.sortWithinPartitions("key", *up).mapInPandas(_edit, _EDITED.format(turn=turn))
    return edited.select(_conversation(messages.schema["conv_id"].dataType.simpleString()), *edited.columns[1:])


class _Audit:
    """What one conversation's edits say, gathered row by row."""

    def __init__(self, key: str) -> None:
        self.key = key
        self.counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.started = False
        self.role = self.turn = None

    def add(self, edit: str, turn, role: str, text: str, old_role: str | None, fault: str | None) -> None:
        self.edits.append(edit)
        self.counts["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True
        if edit == INSERT:
            return
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role[:1] + old_role[:1] not in _FOLLOWS:
            self.counts["illegal"] += 1
        self.role = old_role
        if not pd.isna(turn):
            if self.turn is not None:
                self.counts["gaps"] += max(0, int(turn) - self.turn - 1)
            self.turn = int(turn)

    def row(self) -> tuple:
        return (self.key, *self.counts.values(), "".join(self.edits), self.digest.hexdigest())


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations``: its faults, the repair's cost and edits, and a digest.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit (the edits' letters) and
    repaired_sha256 (of the repaired messages as ``role:text``, one a line).
    """
    names = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    kind = edits.schema["conv_id"].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, audit = ["key", *names, "audit", "repaired_sha256"], None
        for frame in frames:
            done = []
            rows = zip(*(frame[c] for c in ("key", "edit", "turn", "role", "text", "old_role", "fault")))
            for key, *edit in rows:
                if not audit or key != audit.key:
                    if audit:
                        done.append(audit.row())
                    audit = _Audit(key)
                audit.add(*edit)
            yield pd.DataFrame(done, columns=columns)
        if audit:
            yield pd.DataFrame([audit.row()], columns=columns)

    schema = f"key string, {', '.join(f'{name} bigint' for name in names)}, audit string, repaired_sha256 string"
    audits = edits.withColumn("key", _key()).repartition("key").sortWithinPartitions("key", "step").mapInPandas(run, schema)
    return audits.select(_conversation(kind), *audits.columns[1:])
