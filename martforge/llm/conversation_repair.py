"""Repair of broken conversations by the cheapest edits.

A conversation should be an optional system turn and then pairs of a user's and
an assistant's turn. For every place in that order, the search keeps the cheapest
edits that lead there (Viterbi). They form a tree of steps that point back to the
step before. A step that no survivor leads back to any more is dropped, and steps
that all survivors share are put out at once. So memory holds only what is still
open, however long the conversation is.

Edits are letters: K keeps a turn, R gives it the role that is due, D deletes it
and I inserts an empty turn. Of equally cheap repairs, the one whose letters come
first in ASCII order is taken. Survivors cover the same turns at the same cost, so
none is a prefix of another and their open letters decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
START, PROMPTED, ASKED, ANSWERED = range(4)
#: The role that is due in each state, and the state after it.
DUE = {START: ("user", ASKED), PROMPTED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
#: Inserted turns that lead from a state to the end of a conversation.
MISSING_AT_END = {START: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
LEGAL_PAIRS = {"su", "ua", "au"}


@dataclass(frozen=True)
class EditCosts:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    #: Added to a truncated turn that stays.
    truncated: int = 5


class Step:
    """The edits of one turn, with the inserts before it, in one survivor's past."""

    __slots__ = ("before", "letters", "turns", "followers")

    def __init__(self, before: Step | None, letters: str, turns: tuple) -> None:
        self.before, self.letters, self.turns, self.followers = before, letters, turns, 0


def _first_letters_smaller(a: Step, b: Step) -> bool | None:
    """Whether the open letters up to ``a`` come before those up to ``b``; None if both are one step."""
    smaller = None
    while a is not b:
        if a.letters != b.letters:
            smaller = a.letters < b.letters
        a, b = a.before, b.before
    return smaller


class Repair:
    """The search over one conversation: feed it turns, take finished edits."""

    def __init__(self, costs: EditCosts) -> None:
        self.costs, self.root = costs, Step(None, "", ())
        self.survivors: dict[int, tuple[int, Step]] = {START: (0, self.root)}

    def _inserts(self, state: int, most: int) -> Iterator[tuple[int, str, int, tuple]]:
        """The state, letters, cost and turns after up to ``most`` inserted turns."""
        letters, cost, turns = "", 0, ()
        yield state, letters, cost, turns
        for _ in range(most):
            role, state = DUE[state]
            letters, cost, turns = letters + "I", cost + self.costs.insert, (*turns, ("I", None, role, "", None, None))
            yield state, letters, cost, turns

    def _keep_best(self, candidates: Iterator[tuple[int, int, Step, str, tuple]]) -> None:
        """Let the best candidate of each state survive and drop what no survivor needs."""
        best: dict[int, tuple[int, Step, str, tuple]] = {}
        for state, cost, before, letters, turns in candidates:
            old = best.get(state)
            if old is not None and old[0] == cost:
                smaller = _first_letters_smaller(before, old[1])
                if not (letters < old[2] if smaller is None else smaller):
                    continue
            elif old is not None and old[0] < cost:
                continue
            best[state] = (cost, before, letters, turns)
        # After a full pair all can follow that can at the start, but for a system
        # turn, which could be deleted. Without this the survivor that has deleted
        # everything would stay for ever and keep the others open.
        for state, lead in ((START, self.costs.delete), (PROMPTED, 0)):
            if state in best and ANSWERED in best and best[state][0] > best[ANSWERED][0] + lead:
                del best[state]
        ended = [step for _, step in self.survivors.values()]
        self.survivors = {}
        for state, (cost, before, letters, turns) in best.items():
            before.followers += 1
            self.survivors[state] = (cost, Step(before, letters, turns))
        for step in ended:
            while step is not self.root and not step.followers:
                step = step.before
                step.followers -= 1

    def add(self, turn: tuple, role: str, text: str, fault: str | None) -> None:
        """Weigh every edit of the next turn."""
        costs, stays = self.costs, self.costs.truncated if fault == "truncated" else 0

        def candidates():
            for state, (cost, before) in self.survivors.items():
                for now, letters, extra, turns in self._inserts(state, 2 if state in (START, PROMPTED) else 1):
                    total = cost + extra
                    yield now, total + costs.delete, before, letters + "D", (*turns, ("D", turn, None, None, role, fault))
                    if fault in ("blank", "duplicate"):
                        continue
                    due, then = DUE[now]
                    if role[:1] == due[0]:
                        yield then, total + stays, before, letters + "K", (*turns, ("K", turn, role, text, role, fault))
                    elif now == START and role[:1] == "s":
                        yield PROMPTED, total + stays, before, letters + "K", (*turns, ("K", turn, role, text, role, fault))
                    yield then, total + stays + costs.rerole, before, letters + "R", (*turns, ("R", turn, due, text, role, fault))

        self._keep_best(candidates())

    def finish(self) -> None:
        """Insert what is missing at the end and keep the best survivor."""
        self._keep_best(
            (START, cost + extra, before, letters, turns)
            for state, (cost, before) in self.survivors.items()
            for now, letters, extra, turns in list(self._inserts(state, MISSING_AT_END[state]))[-1:])

    def finished(self) -> list[tuple]:
        """The edits that all survivors share and that weren't taken yet."""
        if self.root.followers != 1:
            return []
        # Walk back from one survivor; the shared steps are those below which nothing branches.
        path = []
        step = next(iter(self.survivors.values()))[1]
        while step is not self.root:
            path.append(step)
            step = step.before
        turns = []
        while path and self.root.followers == 1:
            self.root = path.pop()
            turns += self.root.turns
        self.root.before = None
        return turns


def _fault(text: str, repeated: bool) -> str | None:
    text = text.rstrip(SPACE)
    if not text:
        return "blank"
    return "duplicate" if repeated else None if text[-1] in ".!?" else "truncated"


_EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("old_role", pa.string()), ("fault", pa.string())])


def _edits(batches: Iterator[pa.RecordBatch], costs: EditCosts) -> Iterator[pa.RecordBatch]:
    conversation, repair, rows, open_turns = None, None, [], 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _EDITS.types)], schema=_EDITS)

    for batch in batches:
        for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv_id != conversation:
                if repair is not None:
                    repair.finish()
                    rows += [(conversation, *edit) for edit in repair.finished()]
                conversation, repair, open_turns = conv_id, Repair(costs), 0
            text = text or ""
            repair.add(turn, role or "", text, _fault(text, repeated))
            open_turns += 1
            if open_turns % 64 == 0:
                rows += [(conversation, *edit) for edit in repair.finished()]
        if rows:
            yield batch_of(rows)
            rows = []
    if repair is not None:
        repair.finish()
        yield batch_of([(conversation, *edit) for edit in repair.finished()])


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """The cheapest edits that repair every conversation, in order: conv_id, edit
    (K, R, D or I), turn, role and text after the edit (NULL where deleted),
    old_role and fault (of the turn before the edit; NULL where inserted).

    A turn is blank without any character but white space, a duplicate if the
    conversation has its role and text before, and truncated if it doesn't end in
    ``.``, ``!`` or ``?``; the first that holds is its fault. Blank and duplicate
    turns are always deleted. ``turns`` needs conv_id, turn, role and text; turns
    are taken by turn (NULL first), then role and text. A NULL role or text counts
    as empty. A conversation stays in one task, which reads it as a stream."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return ordered.mapInArrow(
        partial(_edits, costs=costs), "conv_id long, edit string, turn long, role string, text string, old_role string, fault string")


class _Audit:
    """What is known of a conversation from the edits read so far."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.cost, self.illegal, self.letters, self.role = conv_id, 0, 0, [], None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first, self.last, self.turns = None, None, 0
        self.text, self.any_text = hashlib.sha256(), False

    def add(self, costs: EditCosts, edit: str, turn: int | None, role: str, text: str, old_role: str, fault: str | None) -> None:
        self.letters.append(edit)
        self.cost += {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[edit]
        if edit != "I":
            self.illegal += self.role is not None and self.role + old_role[:1] not in LEGAL_PAIRS
            self.role = old_role[:1]
            if fault is not None:
                self.faults[fault] += 1
                self.cost += costs.truncated if fault == "truncated" and edit != "D" else 0
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "D":
            self.text.update(f"{chr(10) if self.any_text else ''}{role}:{text}".encode())
            self.any_text = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest())


_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _audits(batches: Iterator[pa.RecordBatch], costs: EditCosts) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _AUDIT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    audit = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is None or conv_id != audit.conv_id:
                done += [audit.row()] if audit else []
                audit = _Audit(conv_id)
            audit.add(costs, *edit)
        if done:
            yield batch_of(done)
    if audit:
        yield batch_of([audit.row()])


def audit_repairs(edits: DataFrame, conversations: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """One row for each conv_id of ``conversations``, from what
    ``repair_conversations`` returned: gaps (turn numbers missing between the first
    and the last), blank, duplicate and truncated turns, illegal (neighbouring
    roles that may not follow each other), cost, audit (the edits' letters) and
    repaired_sha256 (of role:text of each turn left, joined by newlines). All is
    zero or empty for a conversation without turns.

    ``edits`` must come straight from ``repair_conversations``, whose order it keeps."""
    found = edits.mapInArrow(partial(_audits, costs=costs), _AUDIT)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
