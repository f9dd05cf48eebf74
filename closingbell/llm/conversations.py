"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Each conversation is read once as a sorted stream,
from its last turn to its first, so that the cheapest way to finish from any
point is known when the turns are then edited in order.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from tempfile import TemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDITS = ("delete", "insert", "keep", "rerole")  # equally cheap repairs: the first edit of this order counts
DELETE, INSERT, KEEP, REROLE = range(4)
COSTS = (2, 5, 0, 1)
LEFT_TRUNCATED = 5  # cost of a truncated turn that is not deleted

# What has been said so far: nothing, the system turn, a user turn or an assistant turn.
NEXT = (2, 2, 3, 2)  # after the missing turn: a user's, or the assistant's answer
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
SPEAKERS = {2: "user", 3: "assistant"}
SOUND_PAIRS = ("su", "ua", "au")

SPACE = " \t\n\x0b\x0c\r"
HELD = 1 << 24  # characters of one conversation kept in memory; the rest waits in a file of the task
BATCH = 1 << 22  # characters in a batch of repaired turns


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None
    edit: str = ""
    out_of_order: bool = False  # its role cannot follow that of the turn before it


@lru_cache(maxsize=None)
def cheapest(after: tuple[int, ...], speaker: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The costs to finish from each state before a turn, given those ``after`` it, and the edits to choose.

    Costs are relative to the least one, so few different ones occur.  The
    edits take two bits per state, one byte for a turn.
    """
    extra = LEFT_TRUNCATED if fault == "truncated" else 0
    options = []
    for state in range(4):
        cost = {DELETE: COSTS[DELETE] + after[state]}
        if fault in (None, "truncated"):
            cost[REROLE] = COSTS[REROLE] + extra + after[NEXT[state]]
            if speaker in KEPT and (then := KEPT[speaker][state]) is not None:
                cost[KEEP] = extra + after[then]
        options.append(cost)
    best = with_inserts([min(cost.values()) for cost in options])
    chosen = 0
    for state, cost in enumerate(options):
        cost[INSERT] = COSTS[INSERT] + best[NEXT[state]]
        chosen |= min(edit for edit in cost if cost[edit] == best[state]) << 2 * state
    return tuple(cost - min(best) for cost in best), chosen


def with_inserts(costs: list[int]) -> list[int]:
    """Costs from each state if missing turns may be inserted first."""
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


FINISHED = tuple(with_inserts([0, 99, 99, 0]))  # a conversation ends with an answer, or is empty


class Held:
    """The turns of one conversation, last one first, with the edits to choose at each."""

    def __init__(self) -> None:
        self.turns, self.size, self.file, self.starts = [], 0, None, []

    def add(self, turn: Turn, chosen: int) -> None:
        self.turns.append((turn, chosen))
        self.size += len(turn.text) + 100
        if self.size > HELD:
            self.file = self.file or TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.turns, self.file, pickle.HIGHEST_PROTOCOL)
            self.turns, self.size = [], 0

    def in_order(self) -> Iterator[tuple[Turn, int]]:
        yield from reversed(self.turns)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))


def repaired(turns: Iterator[Turn]) -> Iterator[Turn]:
    """The turns of each conversation in order, with their edits and with inserted turns.

    ``turns`` come from the last to the first of each conversation.
    """
    for conv_id, group in groupby(turns, lambda turn: turn.conv_id):
        held, costs = Held(), FINISHED
        for turn in group:
            costs, chosen = cheapest(costs, turn.role[:1], turn.fault)
            held.add(turn, chosen)
        state, before = 0, None
        for turn, chosen in held.in_order():
            while (edit := chosen >> 2 * state & 3) == INSERT:
                state = NEXT[state]
                yield Turn(conv_id, None, SPEAKERS[state], "", None, EDITS[INSERT])
            pair, before = before is not None and before + turn.role[:1], turn.role[:1]
            role = turn.role
            if edit == KEEP:
                state = KEPT[role[:1]][state]
            elif edit == REROLE:
                state = NEXT[state]
                role = SPEAKERS[state]
            yield turn._replace(role=role, edit=EDITS[edit], out_of_order=pair is not False and pair not in SOUND_PAIRS)
        while state not in (0, 3):
            state = NEXT[state]
            yield Turn(conv_id, None, SPEAKERS[state], "", None, EDITS[INSERT])


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, from its last turn to its first, with the fault of each turn."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return (
        rows.withColumn("copy", copy)
        .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        yield from map(Turn, *[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 10,000 that end once their ``size`` exceeds ``BATCH``."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += size(row)
        if total > BATCH or len(part) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)
            part, total = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns with the cheapest edits that make each conversation sound.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Null roles and texts count as one space.  Turns are ordered by ``turn``
    (nulls first), then role and text; rows without ``conv_id`` form one
    conversation.  The initial of a role says who speaks: system, user or
    assistant.

    ``fault`` is the first that applies: ``blank``, ``duplicate`` (role and
    text were there before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end).  Blank and duplicate turns are deleted.  Deleting costs 2, a new role
    1, an inserted empty turn 5, and a truncated turn that stays 5.  Returns
    the columns of :class:`Turn`, deleted turns included, with ``position``
    counting the rows of a conversation from 0; inserted rows have no ``turn``.

    One task streams through a conversation.  Long ones wait in a temporary
    file of that task until their first turn is reached.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("fault", pa.string()), ("edit", pa.string()), ("out_of_order", pa.bool_())])

    def numbered(turns: Iterator[Turn]) -> Iterator[tuple]:
        for conv_id, group in groupby(turns, lambda turn: turn.conv_id):
            for position, turn in enumerate(group):
                yield (conv_id, position, *turn[1:])

    columns = "conv_id long, position long, turn long, role string, text string, fault string, edit string, out_of_order boolean"
    return sorted_turns(turns).mapInArrow(lambda batches: _batches(numbered(repaired(_read(batches))), schema, lambda row: len(row[4])), columns)


def summarise(conv_id: int | None, turns: Iterator[Turn]) -> tuple:
    """What was wrong with one conversation, its edits and a digest of its repaired turns."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = None
    distinct = illegal = cost = 0
    audit, digest, separator = bytearray(), sha256(), b""
    for turn in turns:
        if turn.turn is not None and turn.turn != last:
            first, last, distinct = turn.turn if first is None else first, turn.turn, distinct + 1
        if turn.fault:
            faults[turn.fault] += 1
        illegal += turn.out_of_order
        cost += COSTS[EDITS.index(turn.edit)]
        audit += turn.edit[:1].upper().encode()
        if turn.edit != "delete":
            cost += LEFT_TRUNCATED * (turn.fault == "truncated")
            digest.update(separator + f"{turn.role}:{turn.text}".encode())
            separator = b"\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return (conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest())


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation about its repair by :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers between the first and the last one;
    ``blank, duplicate, truncated`` count faults and ``illegal`` the turns
    whose role cannot follow the one before.  ``cost`` and ``audit`` (the
    initials of all edits) describe the repair; ``repaired_sha256`` is the
    digest of the repaired turns as lines ``role:text``.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (summarise(conv_id, turns) for conv_id, turns in groupby(repaired(_read(batches)), lambda turn: turn.conv_id))
        return _batches(rows, schema, lambda row: len(row[7]))

    columns = "conv_id long, " + ", ".join(f"{name} long" for name in names) + ", audit string, repaired_sha256 string"
    return sorted_turns(turns).mapInArrow(reported, columns)
