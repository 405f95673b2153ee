"""Chat conversations as training text, by a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn
becomes three segments: the mark that opens it, its text, and the mark that
closes it. A flag on each segment says whether the model is trained on it.
Control strings inside texts are escaped, so the segments can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn, what is trained on, and which role may follow
    in which state. A conversation starts in the state ``start``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: frozenset[str] = frozenset({"assistant"})
    states: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "prompted", "user": "asked"},
        "prompted": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    })
    final_states: frozenset[str] = frozenset({"answered"})


def escape(text: str) -> str:
    """Part every ``<`` from a ``|`` after it by one more backslash, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


_SEGMENT = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                      ("loss", pa.bool_()), ("state", pa.string())])


def _format(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    conversation, state, turn = object(), "start", 0
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conversation:
                conversation, state, turn = conv_id, "start", 0
            state = template.states.get(state, {}).get(role, "invalid")
            for part, (segment, loss) in enumerate((
                (template.before_role + escape(role or "") + template.after_role, False),
                (escape(text or ""), role in template.trained_roles),
                (template.after_text, False),
            )):
                rows.append((conv_id, turn, part, segment, loss, state))
            turn += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SEGMENT.types)], schema=_SEGMENT)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation: conv_id, turn (from 0), part (0 opens the
    turn, 1 is its text, 2 closes it), text, loss and state (of the role machine
    after the turn; ``invalid`` from the first role that may not follow).

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are taken in the order of turn, then role and text where it repeats.
    A NULL role or text counts as empty. A conversation is streamed, so its
    length is not bounded by memory."""
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        partial(_format, template=template), "conv_id long, turn long, part int, text string, loss boolean, state string")


class _Digest:
    """What is known of a conversation from the segments read so far."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars, self.valid = conv_id, 0, 0, 0, True
        self.all_turns, self.trained = hashlib.sha256(), hashlib.sha256()

    def row(self, template: ChatTemplate, state: str) -> tuple:
        return (self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.trained.hexdigest(), self.chars,
                state in template.final_states)


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])


def _read(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[pa.RecordBatch]:
    digest, state = None, ""
    for batch in batches:
        done = []
        for conv_id, part, text, loss, now in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv_id != digest.conv_id:
                done += [digest.row(template, state)] if digest else []
                digest = _Digest(conv_id)
            state = now
            digest.chars += len(text)
            if part == 0:
                digest.turns += 1
                digest.all_turns.update(f"{unescape(text[len(template.before_role) : -len(template.after_role)])}\n".encode())
            elif part == 1:
                digest.all_turns.update(f"{unescape(text)}\n".encode())
            if loss:
                digest.loss_chars += len(unescape(text))
                digest.trained.update(unescape(text).encode())
        yield from _summaries(done)
    yield from _summaries([digest.row(template, state)] if digest else [])


def _summaries(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SUMMARY.types)], schema=_SUMMARY)


def summarize_segments(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read conversations back from their segments: conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline for each turn), loss_chars and
    loss_sha256 (of all trained text, unescaped), formatted_chars, and valid
    (whether the role machine ends in a final state)."""
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")
    return ordered.select("conv_id", "part", "text", "loss", "state").mapInArrow(
        partial(_read, template=template),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")
