"""Repairs the structure of conversations at the least cost.

A sound conversation alternates between user and assistant, begins with the user, ends with the
assistant, and may have a system turn ahead. Turns that are blank or repeat an earlier one have to
go. Edits are K (keep, free), R (make it a user's or assistant's turn, 2), D (delete, 3) and I
(insert an empty turn, 2). A truncated turn that stays costs 1.

Whatever follows a turn matters to it only through four costs, one for each state in which the
turn may find the conversation. Less their smallest, these costs take few values. A table holds
what every block of turns makes of each of them, so that a conversation is worked through backward
by one lookup per block. Going forward again, each block is expanded to the edits that are
cheapest, and of equally cheap edits the first by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import fresh_dir

#: Turns in a block.
BLOCK = 4

KEEP, MAKE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role has this initial.
_AFTER_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after a turn whose role can be chosen.
_AFTER_MADE = [USER, USER, ASSISTANT, USER]
#: Costs of each state when no turn follows: missing turns are inserted.
_END = (0, 2 * INSERT, INSERT, 0)
#: Kinds of turns: one that has to go, or its initial (a space for any other), whole or truncated.
KINDS = [None] + [(initial, cut) for initial in "sua " for cut in (False, True)]


def kind_of(initial: str, has_to_go: bool, truncated: bool) -> int:
    """The number of a turn's kind in ``KINDS``."""
    return 0 if has_to_go else 1 + 2 * "sua ".index(initial if initial in tuple("sua") else " ") + truncated


def _edits(kind: int, state: int) -> list[tuple[str, int, int]]:
    """The edits that take this turn: letter, cost and state after it, by letter."""
    found = [("D", DELETE, state)]
    if KINDS[kind]:
        initial, cut = KINDS[kind]
        if (state, initial) in _AFTER_KEPT:
            found.append(("K", KEEP + TRUNCATED * cut, _AFTER_KEPT[state, initial]))
        found.append(("R", MAKE + TRUNCATED * cut, _AFTER_MADE[state]))
    return found


def _costs_before(kind: int, after: tuple[int, ...]) -> list[int]:
    """The costs of each state ahead of a turn, from those behind it."""
    costs = [min(cost + after[then] for _, cost, then in _edits(kind, state)) for state in range(4)]
    for _ in range(4):
        costs = [min(costs[state], INSERT + costs[_AFTER_MADE[state]]) for state in range(4)]
    return costs


class BlockTables:
    """What a turn, and every block of ``BLOCK`` turns, makes of the costs behind it."""

    def __init__(self) -> None:
        numbers, steps = {_END: 0}, []
        for after in (queue := [_END]):
            row = []
            for kind in range(len(KINDS)):
                costs = _costs_before(kind, after)
                less = tuple(cost - min(costs) for cost in costs)
                if less not in numbers:
                    numbers[less] = len(numbers)
                    queue.append(less)
                row.append((numbers[less], min(costs)))
            steps.append(row)
        self.costs = queue
        self.before, self.added = np.moveaxis(np.array(steps), 2, 0)
        self.block_before, self.block_added = self.before, self.added
        for _ in range(BLOCK - 1):
            # The turn ahead of a block is the last digit but counts first from behind.
            then = self.before[self.block_before]
            added = self.block_added[:, :, None] + self.added[self.block_before]
            self.block_before, self.block_added = then.reshape(len(queue), -1), added.reshape(len(queue), -1)
        self.expand = lru_cache(1 << 16)(self._expand)

    def _turn(self, kind: int, after: int, state: int) -> tuple[str, int]:
        """The first of the cheapest edits from a state up to the end of a turn, and the state then."""
        behind, ahead = self.costs[after], self.costs[self.before[after, kind]]
        added, edits = int(self.added[after, kind]), ""
        while True:
            ways = {letter: then for letter, cost, then in _edits(kind, state) if cost + behind[then] == ahead[state] + added}
            if INSERT + ahead[_AFTER_MADE[state]] == ahead[state]:
                ways["I"] = _AFTER_MADE[state]
            letter = min(ways)
            edits, state = edits + letter, ways[letter]
            if letter != "I":
                return edits, state

    def _expand(self, kinds: bytes, after: int, state: int) -> tuple[str, int]:
        """The edits of a block of turns with these costs behind it, and the state then."""
        behind = [after]
        for kind in reversed(kinds[1:]):
            behind.append(int(self.before[behind[-1], kind]))
        edits = ""
        for kind, then in zip(kinds, reversed(behind)):
            letters, state = self._turn(kind, then, state)
            edits += letters
        return edits, state


@lru_cache(1)
def _tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """The cost and the letters of the edits that make turns of these kinds a sound conversation."""
    tables, first = _tables(), len(kinds) % BLOCK
    # A block's number has its last turn as the first digit.
    digits = np.frombuffer(kinds, np.uint8)[first:].reshape(-1, BLOCK).astype(np.int64)
    blocks = digits @ len(KINDS) ** np.arange(BLOCK)
    after, cost, behind = 0, 0, []
    for block in blocks[::-1].tolist():
        behind.append(after)
        cost += int(tables.block_added[after, block])
        after = int(tables.block_before[after, block])
    rest = after
    for kind in reversed(kinds[:first]):
        cost += int(tables.added[rest, kind])
        rest = int(tables.before[rest, kind])
    cost += tables.costs[rest][START]
    letters, state = [], START
    if first:
        edits, state = tables.expand(kinds[:first], after, state)
        letters.append(edits)
    for place, after in zip(range(first, len(kinds), BLOCK), reversed(behind)):
        edits, state = tables.expand(kinds[place : place + BLOCK], after, state)
        letters.append(edits)
    return cost, "".join(letters) + "I" * (_END[state] // INSERT)


class _Report:
    """What is known of a conversation whose turns come one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.kinds, self.seen = conv_id, bytearray(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, initial: str, content: bytes, blank: bool, truncated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.numbers += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        duplicate = not blank and content in self.seen
        truncated = truncated and not blank and not duplicate
        self.seen.add(content)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.kinds.append(kind_of(initial, blank or duplicate, truncated))

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        counts = (self.blank, self.duplicate, self.truncated, self.illegal)
        return (self.conv_id, gaps, *counts, *cheapest_edits(bytes(self.kinds)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _by_conversation(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORT_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in _REPORT.split(", ")[:-1]] + [("audit", pa.string())])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of turns that come in order."""
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Report(conv_id)
            current.add(*turn)
        yield _batch(done, _REPORT_SCHEMA)
    yield _batch([current.row()] if current else [], _REPORT_SCHEMA)


_TURNS = "conv_id long, place long, role string, text string"
_TURNS_SCHEMA = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave; each conversation's edits come ahead of its turns, as place 0."""
    edits, at, state, place, conv_id = "", 0, START, 0, None
    for batch in batches:
        done: list[tuple] = []

        def write(role: str, text: str, then: int) -> None:
            nonlocal place, state
            place, state = place + 1, then
            done.append((conv_id, place, role, text))

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                write("assistant" if state == USER else "user", "", _AFTER_MADE[state])
                at += 1

        for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if number == 0:
                edits, at, state, place = text, 0, START, 0
            elif edits[at] == "K":
                write(role, text, _AFTER_KEPT[state, role[:1]])
                at += 1
            else:
                if edits[at] == "R":
                    write("assistant" if state == USER else "user", text, _AFTER_MADE[state])
                at += 1
            insert()
        yield _batch(done, _TURNS_SCHEMA)


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of each conversation and repairs it.

    Returns two tables. The first has a row for each conversation: ``conv_id``, ``gaps`` (numbers
    missing between its turns), the turns that are ``blank``, a ``duplicate`` (role and text occurred
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end), each counted under the first of
    these that applies, ``illegal`` (neighbours whose roles don't follow each other), and ``cost`` and
    ``audit``, the letters of the edits. The second has the repaired turns: ``conv_id``, ``place``
    (from 1), ``role`` and ``text``; a conversation of which nothing is left has none.

    Turns are taken by number, those without one first, then by role and text. Null roles and texts
    count as one space. Rows without a conversation id form one conversation. Repeated rows are
    duplicates, other columns are ignored, and an empty table gives two empty ones. Tasks hold a
    byte and a digest for each turn of a conversation, but only a batch of its texts.
    """
    spark, path, reports_path = turns.sparkSession, *(fresh_dir(turns.sparkSession, x) for x in ("turns", "repairs"))

    def text_of(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" "))

    numbers = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turns.select(
        F.col(conversation_column).cast("long").alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        text_of(role_column).alias("role"),
        text_of(text_column).alias("text"),
    ).withColumn("place", numbers.cast("long")).write.parquet(path)
    rows = spark.read.parquet(path)
    end = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    seen = rows.select(
        "conv_id",
        "place",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("content"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    _by_conversation(seen).drop("place").mapInArrow(_reports, _REPORT).write.parquet(reports_path)
    reports = spark.read.parquet(reports_path)
    edits = reports.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(rows.select("conv_id", "place", "role", "text"))
    return reports, _by_conversation(both).mapInArrow(_repaired, _TURNS)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each repaired conversation: its turns as ``role:text``, one per line."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 1:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield _batch(done, schema)
        yield _batch([(current, digest.hexdigest())] if digest else [], schema)

    return _by_conversation(turns).mapInArrow(hashes, "conv_id long, repaired_sha256 string")
