"""The research export without identity, and dimension snapshots."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import sf_dir
from martforge.plans.codes import warehouse_dimension_snapshot
from martforge.plans.research import EVENT_TYPES, without_identity
from martforge.rules import DEFAULT_RUN_TS

# Invented events; the ids are short so that they would show in a token.
EVENTS = [(f"2021030{day}-{person}", person, f"2021-03-0{day}", day) for person in range(1, 60) for day in (1, 4, 9)] + [(None, None, "2021-03-01", 1)]


def events(spark):
    rows = spark.createDataFrame(EVENTS, "encounter_key string, person_id bigint, event_date string, source_id bigint")
    return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in EVENT_TYPES.items()])


def test_tokens_and_shifts(spark):
    secret = b"invented secret"
    joined = events(spark).withColumn("source_code", F.concat_ws("|", "encounter_key", "person_id", "event_date"))
    rows = without_identity(joined, secret).collect()
    assert rows == without_identity(joined, secret).collect()
    persons, encounters, shifts = {}, {}, {}
    for row in rows:
        if row.person_token is None:
            assert row.encounter_token is None and row.event_date is None
            continue
        key, person, date = row.source_code.split("|")
        assert person not in row.person_token and row.person_token.isalpha() and row.encounter_token.isalpha()
        persons.setdefault(person, set()).add(row.person_token)
        encounters.setdefault(key, set()).add(row.encounter_token)
        shifts.setdefault(person, set()).add((row.event_date - dt.date.fromisoformat(date)).days)
    for tokens in (persons, encounters):
        assert all(len(t) == 1 for t in tokens.values()) and len(set.union(*tokens.values())) == len(tokens)
    assert all(len(s) == 1 and -365 <= min(s) <= -1 for s in shifts.values()) and len(set.union(*shifts.values())) > 20
    other = {r.person_token for r in without_identity(joined, b"another").collect()}
    assert other & set.union(*persons.values()) == set()


def test_the_secret_stands_in_no_plan(spark):
    secret = b"invented secret"
    plan = without_identity(events(spark), secret)._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in secret)
    assert "invented" not in plan and inner.hex() not in plan.lower() and inner.decode("latin-1") not in plan


def test_snapshot_is_replaced_in_its_place(spark, scratch):
    root = os.path.join(scratch, "snapshots")
    first = warehouse_dimension_snapshot(spark, sf_dir("odd"), snapshot_dir=root)
    later = DEFAULT_RUN_TS.replace(year=2028)
    second = warehouse_dimension_snapshot(spark, sf_dir("odd"), later, root)
    assert first.count() == second.count() > 0
    assert [r.snapshot_ts for r in second.select("snapshot_ts").distinct().collect()] == [later]
    assert [f for f in os.listdir(root) if f.endswith(".json")] == ["_current.json"]
