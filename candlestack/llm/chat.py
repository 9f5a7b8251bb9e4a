"""Format conversations with a template that is only known by what it renders.

A template is any function from a list of turns to a string.  Each turn is
located by rendering the conversation up to it and comparing the result with
the one before.  If the earlier text changed, the template rewrites history.
Within a turn, its content is located by rendering two other contents in its
place: what stays the same before and after them is the template's own text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]

# With a template that looks back a bounded number of turns, so many earlier turns at most are rendered besides.
HISTORY = 64

_CONTROL = re.compile(r"\\|#(?=## )|<(?=/turn>)")
_MARKS = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_MEANINGS = {mark[1]: text for text, mark in _MARKS.items()}
_OPEN, _NAMED, _CLOSE = "### ", ": ", "</turn>\n"


def escaped(text: str) -> str:
    """The text without any string that marks turns."""
    return _CONTROL.sub(lambda m: _MARKS[m[0]], text)


def unescaped(text: str) -> str:
    """What :func:`escaped` was given."""
    return re.sub(r"\\(.)", lambda m: _MEANINGS[m[1]], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` and a line break for each turn, with escaped texts."""
    return "".join(f"{_OPEN}{escaped(t.role).replace(':', _MARKS[':'])}{_NAMED}{escaped(t.text)}{_CLOSE}" for t in turns)


def read_turn(rendered: str) -> Turn:
    """The turn that :func:`marked_turns` rendered."""
    role, _, text = rendered.removeprefix(_OPEN).partition(_NAMED)
    return Turn(unescaped(role), unescaped(text.removesuffix(_CLOSE)))


class Rendering:
    """One conversation, rendered turn by turn.

    Every turn renders all turns so far, unless the template is known to look back
    only ``looks_back`` turns: then the earliest turns are given up from time to time.
    """

    def __init__(self, template: Template, looks_back: int | None = None):
        self._template, self._turns, self._before = template, [], template([])
        self._kept = looks_back
        self.length, self.number = len(self._before), 0

    def add(self, turn: Turn) -> tuple[str, int, int, int, bool]:
        """The text that the turn adds, its start, where its content begins and ends in it, and whether earlier text changed."""
        if self._kept is not None and len(self._turns) >= self._kept + HISTORY:
            self._turns = self._turns[-(self._kept + HISTORY // 2) :]
            self._before = self._template(self._turns)
        now = self._template([*self._turns, turn])
        stable = len(self._before) if now.startswith(self._before) else len(commonprefix([self._before, now]))
        others = [self._template([*self._turns, turn._replace(text=text)]) for text in "01"]
        head = len(commonprefix(others))
        tail = len(commonprefix([other[::-1] for other in others]))
        rewritten = len(self._before) - stable
        start = self.length - rewritten
        self._turns.append(turn)
        self._before = now
        self.length, self.number = start + len(now) - stable, self.number + 1
        return now[stable:], start, max(0, head - stable), max(0, len(now) - tail - stable), rewritten > 0


_TURN_SCHEMA = (
    "conv_id bigint, number bigint, role string, rendered string, start bigint, "
    "content_start bigint, content_end bigint, rewrites_history boolean"
)


def _rendered(batches: Iterator[pa.RecordBatch], template: Template, looks_back: int | None) -> Iterator[pa.RecordBatch]:
    at, rendering = object(), None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if rendering is None or conv_id != at:
                at, rendering = conv_id, Rendering(template, looks_back)
            rows.append((conv_id, rendering.number, role, *rendering.add(Turn(role, text))))
        columns = list(zip(*rows)) or [()] * 8
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
        names = ["conv_id", "number", "role", "rendered", "start", "content_start", "content_end", "rewrites_history"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def rendered_turns(conversations: DataFrame, template: Template, looks_back: int | None = None) -> DataFrame:
    """Every turn as rendered, in order within its conversation: a conversation's text is its turns' texts joined.

    ``start`` is the turn's place in that text; ``content_start`` and
    ``content_end`` bound the turn's own words in ``rendered``.
    ``rewrites_history`` is true where the template changed earlier text; the
    turn then starts at the first change.  Turns are ordered by ``turn``, nulls
    first, then role and text.  Null roles and texts count as empty, repeated rows
    are repeated turns, and rows without ``conv_id`` are one conversation.  Other
    columns are ignored; an empty table gives no rows.

    Any template gives right results, but each turn renders the whole conversation
    up to it.  If the template's text for a turn depends on at most ``looks_back``
    earlier turns, say so: turns then stream through a task, and a conversation of
    any length fits and takes time in proportion.
    """
    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: _rendered(batches, template, looks_back), _TURN_SCHEMA)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    open_row, turns, loss = None, sha256(), sha256()

    def closed() -> tuple:
        return open_row[0], open_row[1], turns.hexdigest(), open_row[2], loss.hexdigest(), open_row[3]

    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "number", "rendered", "content_start", "content_end"))
        for conv_id, number, rendered, start, end in zip(*columns):
            if number == 0:
                if open_row:
                    rows.append(closed())
                open_row, turns, loss = [conv_id, 0, 0, 0], sha256(), sha256()
            role, text = read_turn(rendered)
            turns.update(f"{role}\n{text}\n".encode())
            if role == "assistant":
                learnt = unescaped(rendered[start:end])
                loss.update(learnt.encode())
                open_row[2] += len(learnt)
            open_row[1] += 1
            open_row[3] += len(rendered)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names)
    if open_row:
        yield pa.record_batch([pa.array([v], t) for v, t in zip(closed(), types)], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation as read back from its formatted text: turns, and the assistant's words that are learnt from."""
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return rendered_turns(conversations, marked_turns, looks_back=0).mapInArrow(_read_back, schema)
