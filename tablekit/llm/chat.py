"""Conversations as training text, in a form that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break;
a conversation is the text of its turns in order. Where a role or text holds a control string, a
backslash after its ``<`` makes it plain text, and strings that look so already get one more:
``<|im_end|>`` becomes ``<\\|im_end|>``, and that becomes ``<\\\\|im_end|>``. A line break in a role is
written as ``<|im_break|>``, which is a control string in roles only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|im_break|>"
#: Role whose texts are learned from.
LEARNED = "assistant"

_CONTROL = re.compile(r"<(\\*)(?=\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*)(?=\|im_(?:start|end)\|>)")
_ROLE_CONTROL = re.compile(r"<(\\*)(?=\|im_(?:start|end|break)\|>)")
_ROLE_ESCAPED = re.compile(r"<\\(\\*)(?=\|im_(?:start|end|break)\|>)")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]] | None:
    """The roles and texts of formatted turns; None if the text is anything else."""
    turns, place = [], 0
    while place < len(formatted):
        found = _TURN.match(formatted, place)
        if not found or any(mark in part for part in found.groups() for mark in (START, END)):
            return None
        role, text = found.groups()
        turns.append((_ROLE_ESCAPED.sub(r"<\1", role.replace(BREAK, "\n")), _ESCAPED.sub(r"<\1", text)))
        place = found.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """A turn that :func:`read_turns` reads back as it was.

    It is first written as it stands. If reading it back gives anything else, conflicting parts are
    escaped.
    """
    formatted = f"{START}{role}\n{text}{END}\n"
    if read_turns(formatted) != [(role, text)]:
        role_part = _ROLE_CONTROL.sub(r"<\\\1", role).replace("\n", BREAK)
        text_part = _CONTROL.sub(r"<\\\1", text)
        formatted = f"{START}{role_part}\n{text_part}{END}\n"
        if read_turns(formatted) != [(role, text)]:
            raise ValueError("a turn can't be read back")
    return formatted


def format_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Formats every turn of every conversation.

    Returns ``conv_id``, ``turn``, ``formatted`` and ``learned`` (whether the turn's text is under
    the loss mask), one row per turn. A conversation is its ``formatted`` texts in the order of
    ``turn``. Null roles and texts count as empty. Repeated turns are all kept; other columns are
    ignored.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            done = [format_turn(role, text) for role, text in zip(roles, texts)]
            learned = [role == LEARNED for role in roles]
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(done, pa.string()), pa.array(learned, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "formatted", "learned"])

    return turns.select(
        F.col(conversation_column).cast("long").alias("conv_id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).mapInArrow(formatted, "conv_id long, turn long, formatted string, learned boolean")


class _Digest:
    """What is known of a conversation whose turns come one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.learned = self.characters = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learned: bool) -> None:
        self.characters += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if learned:
                self.learned += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.characters)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums each one up.

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break,
    text, line break of every turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``. Turns with equal numbers are ordered by their formatted text.
    Rows without a conversation id form one conversation. A task holds one batch of turns at a time,
    however long a conversation is.
    """
    ddl = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    names = [column.split()[0] for column in ddl.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        current = None
        for batch in batches:
            done = []
            for conv_id, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(text, learned)
            yield batch_of(done)
        yield batch_of([current.row()] if current else [])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digests, ddl)
