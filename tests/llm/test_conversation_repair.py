"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from martforge.llm.conversation_repair import EditCosts, Repair, audit_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def all_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        inked = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not inked else "duplicate" if (role, text) in seen else None if inked[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """(cost, letters, repaired turns), by trying every edit at every turn."""
    faults = all_faults(turns)

    @cache
    def rest(at, roles):
        # ``roles`` is all that matters of the turns so far: none, s, or the last of the pairs.
        found = [(0, "", ())] if at == len(turns) and roles in ("", "a") else []

        def then(now, role, letter, cost, turn):
            if (role == "s" and roles == "") or (role == "u" and roles in ("", "s", "a")) or (role == "a" and roles == "u"):
                more = rest(now, role)
                if more:
                    found.append((cost + more[0], letter + more[1], (turn, *more[2])))

        if at < len(turns):
            _, role, text = turns[at]
            more = rest(at + 1, roles)
            if more:
                found.append((2 + more[0], "D" + more[1], more[2]))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                then(at + 1, role[:1], "K", extra, (role, text))
                for new in ("user", "assistant"):
                    then(at + 1, new[0], "R", extra + 1, (new, text))
        inserted = {"": "ua", "s": "ua", "u": "a", "a": "u"}[roles]
        # Inserting more than up to the next full pair never pays.
        if inserted[0] == "u":
            for more in [insert_pair(at, roles)]:
                if more:
                    found.append(more)
        else:
            more = after_insert(at, "a")
            if more:
                found.append((5 + more[0], "I" + more[1], (("assistant", ""), *more[2])))
        return min(found, default=None)

    @cache
    def after_insert(at, roles):
        """Go on with a turn or the end, not with another insert."""
        if at == len(turns):
            return (0, "", ()) if roles in ("", "a") else None
        _, role, text = turns[at]
        found = []
        more = rest(at + 1, roles)
        if more:
            found.append((2 + more[0], "D" + more[1], more[2]))
        if faults[at] in (None, "truncated"):
            extra = 5 if faults[at] else 0
            due = "user" if roles == "a" else "assistant"
            if role[:1] == due[0]:
                more = rest(at + 1, due[0])
                found += [(extra + more[0], "K" + more[1], ((role, text), *more[2]))] if more else []
            more = rest(at + 1, due[0])
            found += [(extra + 1 + more[0], "R" + more[1], ((due, text), *more[2]))] if more else []
        return min(found, default=None)

    def insert_pair(at, roles):
        found = []
        more = after_insert(at, "u")
        if more:
            found.append((5 + more[0], "I" + more[1], (("user", ""), *more[2])))
        more = after_insert(at, "a")
        if more:
            found.append((10 + more[0], "II" + more[1], (("user", ""), ("assistant", ""), *more[2])))
        return min(found, default=None)

    return rest(0, "")


def random_turns(rnd, count):
    roles = ["user", "assistant"] * 4 + ["system", "tool", " ", ""]
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "so. "] + [f"Text {i}." for i in range(9)]
    return [(t, rnd.choice(roles[:9] if rnd.random() < 0.8 else roles[:-1]), rnd.choice(texts)) for t in sorted(rnd.choices(range(3 * count + 1), k=count))]


def test_repairs_are_the_cheapest(spark):
    # Made-up turns with every fault.
    rnd = random.Random(3)
    conversations = {i: sorted(random_turns(rnd, rnd.randrange(0, 14))) for i in range(400)}
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    names = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = {r.conv_id: r for r in audit_repairs(repair_conversations(turns), names).collect()}
    assert set(got) == set(conversations)
    for i, own in conversations.items():
        cost, letters, repaired = cheapest(own)
        row, faults = got[i], all_faults(own)
        assert (row.cost, row.audit) == (cost, letters), own
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for _, r, _ in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in own}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, "user", "Hi.", "x"), (1, 4, "assistant", "Yes.", "x"), (2, None, None, None, "x"), (3, 1, "user", None, "x"),
                                   (4, 1, "user", "y" * 10**6, "x"), (4, 2, "assistant", "Long. " * 10**5, "x")], SCHEMA)
    got = {r.conv_id: (r.audit, r.gaps, r.cost) for r in audit_repairs(repair_conversations(turns), turns).collect()}
    assert got == {1: ("KK", 0, 0), 2: ("D", 0, 2), 3: ("D", 0, 2), 4: ("DD", 0, 4)}
    assert audit_repairs(repair_conversations(turns.limit(0)), turns.limit(0)).collect() == []


def test_only_open_steps_are_held():
    """A long conversation keeps few steps; its edits come out on the way."""
    repair, taken, held = Repair(EditCosts()), 0, []
    for i in range(20_000):
        repair.add(i, ("user", "assistant")[i % 2], f"{i}.", None)
        taken += len(repair.finished())
        step = max((s for _, s in repair.survivors.values()), key=id)
        length = 0
        while step is not repair.root:
            step, length = step.before, length + 1
        held.append(length)
    assert max(held) < 50 and taken > 19_900
    repair.finish()
    assert taken + len(repair.finished()) == 20_000


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(rerole=3, delete=1, insert=1, truncated=0)])
def test_other_costs(costs):
    repair = Repair(costs)
    repair.add(0, "assistant", "Hello.", None)
    repair.finish()
    assert "".join(edit[0] for edit in repair.finished()) == "D"
