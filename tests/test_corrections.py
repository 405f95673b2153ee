"""Correction runs, safe replacement and undoing a run."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, rows_of_spark
from conftest import sf_dir
from martforge.plans import corrections, research
from martforge.plans.changes import read_next_extract, with_changes
from martforge.plans.nightly import INCREMENTAL, REFRESHED, load_all
from martforge.rules import DEFAULT_RULES
from martforge.schemas import SOURCE_SCHEMAS
from martforge.sources.marts import MartStore
from martforge.sources.tables import SourceSchemaError, Sources

TS = dt.datetime
FIRST, SECOND, THIRD = TS(2027, 1, 1), TS(2027, 1, 2), TS(2027, 1, 3)


def contents(store, marts=INCREMENTAL, dated=False, **runs):
    frames = {m: store.read(m, **runs) if m in INCREMENTAL else store.read_full(m) for m in marts}
    return {m: rows_of_spark(df if dated else df.drop("run_date")) for m, df in frames.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_marts_equal_a_new_load(spark, scratch, folder):
    src, extract = Sources(spark, sf_dir(folder)), read_next_extract(spark, sf_dir(folder))
    store = MartStore(spark, os.path.join(scratch, f"corrected-{folder}"))
    load_all(src, store, 1, FIRST)
    before = contents(store, dated=True)
    report = {r.mart: r for r in corrections.correct_marts(src, extract, store, 2, SECOND).collect()}

    _, now = with_changes(src, extract)
    fresh = MartStore(spark, os.path.join(scratch, f"fresh-{folder}"))
    load_all(now, fresh, 1, SECOND)
    got, want = contents(store), contents(fresh)
    for mart in INCREMENTAL:
        assert_same_bag(got[mart], want[mart], mart)
        row = report[mart]
        assert row.kept_rows + row.removed_rows == len(before[mart]) and row.kept_rows + row.added_rows == len(got[mart])
        assert row.removed_rows > 0 or row.added_rows > 0
        dates = {r.run_date: r["count"] for r in store.read(mart).groupBy("run_date").count().collect()}
        assert dates == {date: n for date, n in ((FIRST, row.kept_rows), (SECOND, row.added_rows)) if n}
        assert_same_bag(rows_of_spark(store.read(mart, before=2)), before[mart], f"{mart} before the correction")

    again = corrections.correct_marts(now, extract, store, 3, THIRD).collect()
    assert all((r.removed_rows, r.added_rows) == (0, 0) for r in again)
    load_all(now, store, 4, THIRD)
    assert all(store.delta(mart, 4).count() == 0 for mart in ("visits", "charges", "diagnoses"))


# Everything below is made up: two patients, a code for visits and one for billing.
TABLES = {
    "patient": [{"pat_id": p, "last_name": n, "first_name": "Ann"} for p, n in ((1, "Smith"), (2, "Jones"))],
    "ident": [{"pat_id": 1, "mrn": "0000123"}, {"pat_id": 2, "mrn": "0000124"}],
    "cpt": [{"prs_id": 10, "cpt_code": "Visit", "hsp_code": "CONSULT", "description": "Consultation"},
            {"prs_id": 11, "cpt_code": "70001", "hsp_code": "SCAN", "description": "Scan"}],
    "proc_dim": [{"proc_key": 5, "proc_cd": "70001", "proc_name": "Scan", "proc_cat": "Imaging"}],
    "schedule": [{"sch_id": s, "sch_set_id": s, "pat_id": p, "appt_ts": TS(2021, 3, s, 9), "activity": "CONSULT", "status": "C"}
                 for s, p in ((1, 1), (2, 2))],
    "charge": [{"chg_id": c, "pat_id": p, "sch_id": s, "prs_id": 11, "proc_ts": TS(2021, 3, 1, 10), "create_ts": TS(2021, 3, 4), "reviewed": 1,
                "void": 0, "prof_exported": 1, "tpg_id1": 7} for c, p, s in ((100, 1, 1), (101, 1, 1), (102, 2, 2), (103, 2, None))],
    "topog": [{"tpg_id": 7, "diag_code": "C50"}],
    "pharm_adm": [{"rxa_set_id": 50, "version": 0, "rxo_set_id": 1, "pat_id": 2, "adm_ts": TS(2021, 3, 2, 11), "adm_code": 3, "status_enum": 3}],
}


def tiny_sources(spark, changes):
    """The tables above and an extract with ``changes``: (source, row) pairs."""
    frames = {name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in TABLES.get(name, [])], schema)
              for name, schema in SOURCE_SCHEMAS.items()}
    extract = None
    for number, (source, row) in enumerate(changes):
        schema = SOURCE_SCHEMAS[source]
        one = spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).select(
            F.lit(number).alias("change_id"), F.lit(source).alias("source"), "*")
        extract = one if extract is None else extract.unionByName(one, allowMissingColumns=True)
    for name in ("schedule", "charge", "pharm_adm"):
        empty = frames[name].limit(0).select(F.lit(0).alias("change_id"), F.lit(name).alias("source"), "*")
        extract = extract.unionByName(empty, allowMissingColumns=True)
    return Sources(spark, "nowhere").replaced(**frames), extract


CHANGES = [
    ("charge", {**TABLES["charge"][0], "void": 1}),
    ("charge", {**TABLES["charge"][3], "create_ts": None}),  # incomplete, so it doesn't count
    ("schedule", {**TABLES["schedule"][1], "appt_ts": TS(2021, 3, 5, 9)}),
    ("schedule", {**TABLES["schedule"][1], "appt_ts": TS(2021, 3, 9, 9)}),  # later than the one before
]


def test_a_voided_charge_and_a_moved_visit(spark, scratch):
    """Charge 100 goes; 101 stays and keeps the diagnosis of that day. Visit 2 moves,
    so charge 102 gets another encounter with its diagnosis, and drug 50 loses its visit."""
    src, extract = tiny_sources(spark, CHANGES)
    store = MartStore(spark, os.path.join(scratch, "tiny"))
    load_all(src, store, 1, FIRST)
    report = {r.mart: (r.kept_rows, r.removed_rows, r.added_rows) for r in corrections.correct_marts(src, extract, store, 2, SECOND).collect()}
    assert report == {"visits": (1, 1, 1), "charges": (2, 2, 1), "diagnoses": (2, 1, 1), "drugs": (0, 1, 1)}
    assert {r.chg_id for r in store.removed("charges", 2).collect()} == {100, 102}
    assert [(r.chg_id, r.appt_ts) for r in store.delta("charges", 2).collect()] == [(102, TS(2021, 3, 9, 9))]
    assert [(r.encounter_key, r.run_date) for r in store.read("drugs").collect()] == [(None, SECOND)]


def test_changes_are_taken_out_of_few_rows(spark, scratch, monkeypatch):
    """A correction never needs the whole of a large table after its changes."""
    src, extract = tiny_sources(spark, CHANGES)
    store = MartStore(spark, os.path.join(scratch, "few"))
    load_all(src, store, 1, FIRST)
    changed, now = with_changes(src, extract)
    monkeypatch.setattr(corrections, "with_changes", lambda *_: (changed, now.replaced(charge=None, pharm_adm=None)))
    report = {r.mart: (r.kept_rows, r.removed_rows, r.added_rows) for r in corrections.correct_marts(src, extract, store, 2, SECOND).collect()}
    assert report == {"visits": (1, 1, 1), "charges": (2, 2, 1), "diagnoses": (2, 1, 1), "drugs": (0, 1, 1)}


def test_a_stopped_correction_can_be_repeated(spark, scratch, monkeypatch):
    src, extract = tiny_sources(spark, CHANGES)
    store = MartStore(spark, os.path.join(scratch, "stopped"))
    load_all(src, store, 1, FIRST)
    before = contents(store, INCREMENTAL + REFRESHED, dated=True)
    with monkeypatch.context() as stop:
        stop.setattr(corrections.Correction, "drugs", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.correct_marts(src, extract, store, 2, SECOND)
    assert contents(store, INCREMENTAL + REFRESHED, dated=True) == before
    first = sorted(corrections.correct_marts(src, extract, store, 2, SECOND).collect())
    after = contents(store, dated=True)
    assert sorted(corrections.correct_marts(src, extract, store, 2, SECOND).collect()) == first
    assert contents(store, dated=True) == after

    undone = {r.mart: (r.rows_before, r.rows_after) for r in corrections.undo_run(store, 2).collect()}
    assert undone == {m: (len(after[m]) if m in after else len(before[m]), len(before[m])) for m in before}
    store.undo(2)
    assert contents(MartStore(spark, store.root), INCREMENTAL + REFRESHED, dated=True) == before


def test_feeds_are_delivered_once(spark, scratch):
    """The next run brings a visit of patient 1 with a charge, and a charge without a visit."""
    visit = {**TABLES["schedule"][0], "sch_id": 9, "sch_set_id": 9, "appt_ts": TS(2021, 4, 1, 9)}
    charge = {**TABLES["charge"][0], "chg_id": 200, "sch_id": 9, "proc_ts": TS(2021, 4, 1, 9)}
    late = {**TABLES["charge"][0], "chg_id": 201, "proc_ts": TS(2021, 3, 1, 12)}
    src, extract = tiny_sources(spark, [("schedule", visit), ("charge", charge), ("charge", late), ("charge", {**charge, "chg_id": 202, "sch_id": None})])
    store, warehouse = (MartStore(spark, os.path.join(scratch, name)) for name in ("feeds", "warehouse"))
    corrections.load_two_runs(src, extract, store, 2)
    for _ in range(2):
        rows = sorted((r.visit_sets, r.charges, r.diagnoses, r.known) for r in research.deliver_feeds(store, warehouse, 2).collect())
        assert rows == [(0, 1, 0, True), (1, 1, 1, False)]
        assert {m: warehouse.read(m).count() for m in research.FEEDS} == {"visits": 1, "charges": 2, "diagnoses": 1}


def test_relinked_charges_stay(spark, scratch):
    """Charge 103 names no appointment; charge 104 names one of the other patient."""
    stray = {**TABLES["charge"][0], "chg_id": 104, "sch_id": 2}
    late = {**TABLES["charge"][3], "proc_ts": TS(2021, 3, 2, 12)}
    src, extract = tiny_sources(spark, [("charge", stray), ("charge", late)])
    src = with_changes(src, extract)[1]
    store = MartStore(spark, os.path.join(scratch, "relinked"))
    load_all(src, store, 1, FIRST)
    before = {r.chg_id: r.asDict() for r in store.read("charges").collect()}
    keys = {r.pat_id: r.encounter_key for r in store.read("visits").collect()}
    found = {r.chg_id: (r.encounter_key, r.visit_sets, r.sch_set_id, r.wrong_patient) for r in corrections.relink_charges(src, store, 2, SECOND).collect()}
    assert found == {103: (keys[2], 1, 2, False), 104: (keys[1], 1, 1, True)}
    for chg_id, (key, *_) in found.items():
        before[chg_id]["encounter_key"] = key
    assert {r.chg_id: r.asDict() for r in store.read("charges").collect()} == before
    # charge 102 was done the day before its appointment, so there are three patient-days
    assert {(r.pat_id, r.appt_date.day, r.encounter_key) for r in store.read("diagnoses").collect()} == {(1, 1, keys[1]), (2, 1, keys[2]), (2, 2, keys[2])}
    assert corrections.relink_charges(src, store, 3, THIRD).collect() == []


def test_a_failed_refresh_leaves_the_old_mart(spark, scratch):
    src, _ = tiny_sources(spark, CHANGES)
    store = MartStore(spark, os.path.join(scratch, "refresh"))
    load_all(src, store, 1, FIRST)
    before = contents(store, REFRESHED, dated=True)
    broken = src.replaced(ident=src.ident.withColumn("mrn", F.raise_error(F.lit("bad extract")).cast("string")))
    with pytest.raises(Exception, match="bad extract"):
        load_all(broken, store, 2, SECOND, DEFAULT_RULES)
    with pytest.raises(Exception, match="bad extract"):
        store.replace("patients", broken.ident.selectExpr("pat_id", "mrn", "mrn AS pat_name", "'Y' AS is_valid", "NULL AS run_date"))
    assert contents(store, REFRESHED, dated=True) == before


def test_a_run_with_a_wrong_column_fails_the_next_read(spark, scratch):
    src, _ = tiny_sources(spark, CHANGES)
    store = MartStore(spark, os.path.join(scratch, "wrong"))
    load_all(src, store, 1, FIRST)
    (folder,) = glob.glob(store.path("visits") + "/run_id=1/*")
    renamed = store.read("visits").withColumnRenamed("encounter_key", "encounter").toPandas()
    spark.createDataFrame(renamed.astype(str)).write.mode("overwrite").parquet(folder)
    with pytest.raises(SourceSchemaError, match="encounter_key"):
        MartStore(spark, store.root).read("visits")
