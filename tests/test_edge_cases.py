"""Hand-built rows for every rule branch. All names, MRNs and codes below are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.clinical import duration_hr_min, hours_between
from martforge.functions.text import like_any
from martforge.operators.graph import bipartite_components
from martforge.plans import charges, codes, diagnoses, drugs, patients, visits
from martforge.schemas import SOURCE_SCHEMAS
from martforge.sources.marts import MartStore
from martforge.sources.tables import SourceSchemaError

TS = dt.datetime


def frame(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


# ---------------------------------------------------------------- patients

def test_patient_flags(spark):
    patient = frame(spark, "patient", [
        {"pat_id": 1, "last_name": "Smith  ", "first_name": "Ann", "middle_name": "  "},
        {"pat_id": 2, "last_name": "Jones", "first_name": "Bo", "middle_name": "Quinn"},
        {"pat_id": 3, "last_name": "Lee", "first_name": None, "middle_name": None},
        {"pat_id": 4, "last_name": "zzed", "first_name": "al", "middle_name": None},
        {"pat_id": 5, "last_name": "Daily-QA", "first_name": "Run", "middle_name": None},
        {"pat_id": 6, "last_name": "hold", "first_name": "slot  ", "middle_name": None},
        {"pat_id": 0, "last_name": "Real", "first_name": "Name", "middle_name": None},
        {"pat_id": 7, "last_name": "Ok", "first_name": "Fine", "middle_name": None},
        {"pat_id": 8, "last_name": "Ok", "first_name": "Fine", "middle_name": None},
    ])
    ident = frame(spark, "ident", [
        {"pat_id": 1, "mrn": "4410021"}, {"pat_id": 2, "mrn": None},
        {"pat_id": 4, "mrn": "4410022"}, {"pat_id": 5, "mrn": "4410023"},
        {"pat_id": 6, "mrn": "4410024"}, {"pat_id": 0, "mrn": "4410025"},
        {"pat_id": 7, "mrn": ""}, {"pat_id": 7, "mrn": "  "}, {"pat_id": 7, "mrn": "44x1"},
        {"pat_id": 8, "mrn": "9999999 "}, {"pat_id": 8, "mrn": "4410026"}, {"pat_id": 8, "mrn": "4410026"},
    ])
    mart = patients.build_patients(patient, ident)
    rows = sorted((r.pat_id, r.mrn, r.pat_name, r.is_valid) for r in mart.collect())
    assert (1, "4410021", "Smith, Ann", "Y") in rows
    assert (2, None, "Jones, Bo Q.", "Y") in rows
    assert (3, None, "Lee, ", "Y") in rows          # no ident row: NULL MRN, still valid
    assert (4, "4410022", "zzed, al", "N") in rows   # name pattern ZZ%
    assert (5, "4410023", "Daily-QA, Run", "N") in rows  # '_' is a one-character wildcard
    assert (6, "4410024", "hold, slot", "N") in rows  # name list, case and trailing blanks ignored
    assert (0, "4410025", "Real, Name", "N") in rows  # sentinel id
    assert [r[3] for r in rows if r[0] == 7] == ["N", "N", "N"]  # blank, spaces, letter
    assert sorted(r[3] for r in rows if r[0] == 8) == ["N", "Y", "Y"]  # repeated ident rows repeat

    admission = {r.pat_id: (r.admitted, r.mrn_rows, r.valid_rows)
                 for r in patients.patient_admission(mart).collect()}
    assert admission[8] == (True, 3, 2)
    assert admission[7] == (False, 3, 0)

    reasons = {(r.pat_id, r.mrn, r.reason) for r in patients.flag_reasons(mart).collect()}
    assert (7, "44x1", "mrn_letter") in reasons and (7, "", "mrn_blank") in reasons
    assert (8, "9999999 ", "mrn_list") in reasons and (0, "4410025", "sentinel_id") in reasons


def test_like_any_wildcard(spark):
    df = spark.createDataFrame([("Unit Check",), ("unitxcheck  ",), ("unitcheck",)], "v string")
    got = [r[0] for r in df.select(like_any("v", ["%unit_check%"])).collect()]
    assert got == [True, True, False]


def test_null_patient_id_becomes_sentinel(spark):
    patient = spark.createDataFrame([(None, "Ok", "Fine", None, None, None, None)], SOURCE_SCHEMAS["patient"])
    ident = frame(spark, "ident", [])
    [row] = patients.build_patients(patient, ident).collect()
    assert row.pat_id == 0 and row.is_valid == "N"


# ---------------------------------------------------------------- codes

@pytest.fixture(scope="module")
def code_tables(spark):
    cpt = frame(spark, "cpt", [
        {"prs_id": 1, "cpt_code": " ", "hsp_code": "X12"},              # blank cpt, X hsp: admin
        {"prs_id": 2, "cpt_code": None, "hsp_code": "X12"},             # NULL cpt: not admin
        {"prs_id": 3, "cpt_code": "70001 26", "hsp_code": "B70001"},    # billing despite modifier
        {"prs_id": 4, "cpt_code": "", "hsp_code": "J9999 JW", "drg_id": 4},  # waste modifier only
        {"prs_id": 5, "cpt_code": "ov ", "hsp_code": None},             # scheduling category
        {"prs_id": 6, "cpt_code": "misc", "hsp_code": "RadTx"},         # used as an activity
        {"prs_id": 7, "cpt_code": "Admin", "hsp_code": "ADM7"},         # admin, also ordering
        {"prs_id": 8, "cpt_code": "70002", "hsp_code": "J1234"},        # billing and supply
        {"prs_id": 9, "cpt_code": "x", "hsp_code": "OLD"},              # retired
    ])
    proc_dim = frame(spark, "proc_dim", [
        {"proc_key": 101, "proc_cd": "70001", "proc_name": "a", "proc_cat": "Radiation"},
        {"proc_key": 102, "proc_cd": "70002", "proc_name": "b", "proc_cat": "Imaging"},
        {"proc_key": 103, "proc_cd": "j1234 ", "proc_name": "c", "proc_cat": "Drug"},
        {"proc_key": 104, "proc_cd": "?", "proc_name": "placeholder", "proc_cat": "none"},
        {"proc_key": 105, "proc_cd": "Admin", "proc_name": "admin", "proc_cat": "Admin"},
    ])
    schedule = frame(spark, "schedule", [{"sch_id": 1, "sch_set_id": 1, "activity": "radtx "}])
    obs_req = frame(spark, "obs_req", [
        {"obr_set_id": 1, "version": 0, "orc_set_id": 50, "prs_id": 7, "obs_ts": TS(2015, 1, 1)},
        {"obr_set_id": 2, "version": 0, "orc_set_id": 51, "prs_id": 6, "obs_ts": TS(2015, 1, 1)},
        {"obr_set_id": 3, "version": 0, "orc_set_id": 50, "prs_id": 3, "obs_ts": None},
    ])
    orders = frame(spark, "clinical_orders", [
        {"orc_set_id": 50, "version": 1, "order_type": 1}, {"orc_set_id": 50, "version": 0, "order_type": 3},
        {"orc_set_id": 51, "version": 0, "order_type": 4},
    ])
    return cpt, proc_dim, schedule, obs_req, orders


def test_code_classes(spark, code_tables):
    classes = codes.CodeClasses(*code_tables)
    admin = {r.prs_id for r in classes.administrative.collect()}
    assert admin == {1, 7, 9}
    assert {(r.prs_id, r.proc_key) for r in classes.billing.collect()} == {(3, 101), (8, 102)}
    assert {(r.prs_id, r.proc_key) for r in classes.supply.collect()} == {(4, None), (8, 103)}
    assert {r.prs_id for r in classes.scheduling.collect()} == {5, 6}
    # any-version type-1 order admits the request; NULL request time fails
    assert {(r.prs_id, r.proc_key) for r in classes.ordering.collect()} == {(7, 105)}

    mart = {(r.prs_id, r.proc_key): r for r in codes.build_codes(classes).collect()}
    assert set(mart) == {(1, 0), (2, 0), (3, 101), (4, 0), (5, 0), (6, 0), (7, 105), (8, 102), (8, 103), (9, 0)}
    r4 = mart[(4, 0)]
    assert (r4.is_drug, r4.proc_cd, r4.proc_name, r4.drg_id) == ("Y", " ", " ", 4)
    r7 = mart[(7, 105)]
    assert (r7.is_administrative, r7.is_ordering, r7.is_billing) == ("Y", "Y", "N")
    assert mart[(5, 0)].sch_activity == " " and mart[(6, 0)].sch_activity == "RadTx"
    assert mart[(2, 0)].drg_id == 0


def test_placeholder_key_has_no_attributes(spark, code_tables):
    cpt, proc_dim, schedule, obs_req, orders = code_tables
    cpt = cpt.unionByName(frame(spark, "cpt", [{"prs_id": 10, "cpt_code": "?", "hsp_code": "Q"}]))
    obs = obs_req.unionByName(frame(spark, "obs_req", [
        {"obr_set_id": 4, "version": 0, "orc_set_id": 50, "prs_id": 10, "obs_ts": TS(2016, 1, 1)}]))
    classes = codes.CodeClasses(cpt, proc_dim, schedule, obs, orders)
    [row] = [r for r in classes.crosswalk.collect() if r.prs_id == 10]
    assert row.proc_key == 104 and row.proc_cd is None and row.proc_name is None


# ---------------------------------------------------------------- visits

def test_visit_keys_facilities_and_durations(spark):
    schedule = frame(spark, "schedule", [
        {"sch_id": 1, "sch_set_id": 1, "pat_id": 7, "appt_ts": TS(2021, 3, 4, 9), "dept": "RADONC", "activity": None,
         "duration": 90},
        {"sch_id": 2, "sch_set_id": 2, "pat_id": 7, "appt_ts": TS(2021, 3, 4, 15), "dept": "radonc ", "activity": "srs",
         "duration": 5},
        {"sch_id": 3, "sch_set_id": 3, "pat_id": None, "appt_ts": TS(2021, 3, 4, 15), "dept": "MEDONC",
         "location": "riverside clinic", "duration": None},
        {"sch_id": 4, "sch_set_id": 4, "pat_id": 8, "appt_ts": None, "dept": "RADONC", "activity": "Chemo",
         "duration": 240},
    ])
    fac = visits.facility()
    rows = {r.sch_id: r for r in schedule.select(
        "sch_id", fac["name"].alias("n"), fac["id"].alias("i"), duration_hr_min("duration").alias("d"),
        visits.encounter_key("appt_ts", "pat_id").alias("k")).collect()}
    assert (rows[1].n, rows[1].i) == ("CC Main", 5)          # RADONC with NULL activity
    assert (rows[2].n, rows[2].i) == ("CC Radiosurgery", 89)
    assert (rows[3].n, rows[3].i) == ("CC Riverside", 77)
    assert (rows[4].n, rows[4].i) == ("CC Radiation", 102)
    assert [rows[i].d for i in (1, 2, 3, 4)] == ["01:30", "00:05", None, "04:00"]
    assert rows[1].k == rows[2].k == "20210304-7" and rows[3].k is None and rows[4].k is None


def test_one_captured_revision_admits_its_set(spark):
    patient = frame(spark, "patient", [{"pat_id": 7, "last_name": "Ok", "first_name": "Fine"}])
    ident = frame(spark, "ident", [{"pat_id": 7, "mrn": "123"}])
    cpt = frame(spark, "cpt", [
        {"prs_id": 1, "cpt_code": "Sched", "hsp_code": "FU", "description": "follow up"},
        {"prs_id": 2, "cpt_code": "Visit", "hsp_code": "fu ", "description": "  "},
    ])
    schedule = frame(spark, "schedule", [
        {"sch_id": 10, "sch_set_id": 10, "pat_id": 7, "appt_ts": TS(2020, 1, 1, 8), "activity": "FU", "status": "X",
         "short_desc": "short"},
        {"sch_id": 11, "sch_set_id": 10, "pat_id": 7, "appt_ts": TS(2020, 1, 2, 8), "activity": "FU", "status": "c  "},
        {"sch_id": 12, "sch_set_id": 12, "pat_id": 7, "appt_ts": TS(2009, 12, 31), "activity": "FU", "status": "C"},
    ])
    pats = patients.build_patients(patient, ident)
    classes = codes.CodeClasses(cpt, frame(spark, "proc_dim", []), schedule,
                                frame(spark, "obs_req", []), frame(spark, "clinical_orders", []))
    cmart = codes.build_codes(classes)
    rows = visits.build_visits(schedule, cpt, pats, cmart, None).collect()
    # both revisions of set 10, once per distinct description; set 12 is before the floor
    assert {r.sch_set_id for r in rows} == {10}
    got = sorted((r.appt_ts, r.activity_desc) for r in rows)
    assert got == [(TS(2020, 1, 1, 8), "follow up"), (TS(2020, 1, 1, 8), "short"),
                   (TS(2020, 1, 2, 8), "FU"), (TS(2020, 1, 2, 8), "follow up")]
    prior = spark.createDataFrame(rows, visits.build_visits(schedule, cpt, pats, cmart, None).schema)
    assert visits.build_visits(schedule, cpt, pats, cmart, prior).count() == 0


# ---------------------------------------------------------------- charges

def _charge(**kw):
    base = {"pat_id": 7, "sch_id": None, "prs_id": 1, "proc_ts": TS(2021, 3, 8), "create_ts": TS(2021, 3, 9, 10),
            "reviewed": 1, "void": 0, "prof_exported": 1, "tech_exported": 0, "days_units": Decimal("1.0000")}
    base.update(kw)
    return base


def test_finalised_gate_and_fallback_key(spark):
    patient = frame(spark, "patient", [{"pat_id": 7, "last_name": "Ok", "first_name": "Fine"}])
    ident = frame(spark, "ident", [{"pat_id": 7, "mrn": "1"}, {"pat_id": 7, "mrn": "2"}])  # two valid MRNs
    charge = frame(spark, "charge", [
        _charge(chg_id=55),
        _charge(chg_id=56, reviewed=0), _charge(chg_id=57, void=1), _charge(chg_id=58, prof_exported=0),
        _charge(chg_id=59, void=None), _charge(chg_id=60, prof_exported=None, tech_exported=1),
        _charge(chg_id=61, prof_exported=None, tech_exported=0), _charge(chg_id=62, proc_ts=TS(2009, 12, 31)),
    ])
    fin = charges.finalised_charges(charge, patients.build_patients(patient, ident))
    assert sorted(r.chg_id for r in fin.collect()) == [55, 60]

    schedule = frame(spark, "schedule", [])
    visits_rows = spark.createDataFrame([], "sch_set_id bigint, encounter_key string")
    keys = charges.encounter_keys(charge.where("chg_id = 55"), schedule, visits_rows).collect()
    assert [(r.encounter_key, r.from_visit) for r in keys] == [("20210309-55-7", False)]


def test_stale_revision_links_to_its_set(spark):
    charge = frame(spark, "charge", [_charge(chg_id=1, sch_id=100), _charge(chg_id=2, sch_id=101),
                                     _charge(chg_id=3, sch_id=999), _charge(chg_id=4, sch_id=None)])
    schedule = frame(spark, "schedule", [{"sch_id": 100, "sch_set_id": 100}, {"sch_id": 101, "sch_set_id": 100}])
    got = {r.chg_id: (r.sch_set_id, r.linked, r.stale) for r in charges.bridge_report(charge, schedule).collect()}
    assert got == {1: (100, True, True), 2: (100, True, False), 3: (0, False, False), 4: (0, False, False)}


def test_diagnosis_slots_collapse(spark):
    rows = spark.createDataFrame(
        [("20210304-7", 7, dt.date(2021, 3, 4), 3, 3, None, 999)],
        "encounter_key string, pat_id bigint, appt_date date, tpg_id1 bigint, tpg_id2 bigint, tpg_id3 bigint, "
        "tpg_id4 bigint")
    topog = frame(spark, "topog", [{"tpg_id": 3, "diag_code": "C50.9", "description": "breast"}])
    got = diagnoses.daily_candidates(rows, topog).collect()
    assert [(r.tpg_id, r.diag_code) for r in got] == [(3, "C50.9")]

    # two keys on one patient-day: two rows together, one when loaded apart
    two = spark.createDataFrame(
        [("k1", 7, dt.date(2021, 3, 4), 3, None, None, None), ("k2", 7, dt.date(2021, 3, 4), 3, None, None, None)],
        rows.schema)
    assert diagnoses.build_diagnoses(two, topog, None).count() == 2
    prior = diagnoses.build_diagnoses(two.where("encounter_key = 'k1'"), topog, None)
    assert diagnoses.build_diagnoses(two, topog, prior).count() == 0


# ---------------------------------------------------------------- drugs

def test_administration_filters_labels_and_status(spark):
    adm = frame(spark, "pharm_adm", [
        {"rxa_set_id": i, "version": 0, "rxo_set_id": 1, "adm_ts": TS(2017, 1, 1), "adm_code": code,
         "status_enum": status, "prs_id": prs, "pat_id": 7}
        for i, (code, status, prs) in enumerate([
            (10, 3, None), (10, 1, None), (10, 4, None), (10, 7, None), (10, None, None),
            (None, 3, None), (929, 3, None), (0, 3, 55), (0, 8, None), (11, 2, None)])])
    given = drugs.administered(adm)
    assert sorted(r.rxa_set_id for r in given.collect()) == [0, 7, 8, 9]
    drug = frame(spark, "drug", [{"drg_id": 10, "drug_label": "Drug A", "generic_name": None, "med_id": 1}])
    desc = spark.createDataFrame([(55, "supply code")], "prs_id bigint, desc string")
    labels = {r.rxa_set_id: (r.drug_label, r.drug_generic_name) for r in drugs.with_labels(given, drug, desc).collect()}
    assert labels == {0: ("Drug A", ""), 7: ("supply code", ""), 8: (" ", ""), 9: (None, "")}
    status = {r.adm_status for r in drugs.status_summary(adm).collect()}
    assert {"other", "Void", "Hold", "Pending", "Complete", "Close"} <= status


def test_best_codes_compare_as_text(spark):
    cmap = frame(spark, "drug_code_map", [
        {"med_id": 1, "code_set": 1, "code_value": "900", "best_match": 0},
        {"med_id": 1, "code_set": 1, "code_value": "100", "best_match": 1},
        {"med_id": 2, "code_set": 1, "code_value": "10", "best_match": None},
        {"med_id": 2, "code_set": 1, "code_value": "9", "best_match": None},
        {"med_id": None, "rm_id": None, "code_set": 1, "code_value": "5"},
    ])
    got = {(r.med_id, r.code_set): r.code_value for r in drugs.best_codes(cmap).collect()}
    assert got == {(1, 1): "100", (2, 1): "9"}


def test_same_day_join_and_watermark(spark):
    adm = frame(spark, "pharm_adm", [
        {"rxa_set_id": 1, "version": 0, "rxo_set_id": 1, "pat_id": 7, "adm_ts": TS(2021, 3, 4, 12)},
        {"rxa_set_id": 2, "version": 0, "rxo_set_id": 1, "pat_id": 7, "adm_ts": TS(2021, 3, 5, 12)},
        {"rxa_set_id": 3, "version": 0, "rxo_set_id": 1, "pat_id": None, "adm_ts": TS(2021, 3, 4, 12)},
    ])
    visit_rows = spark.createDataFrame(
        [(7, dt.date(2021, 3, 4), "20210304-7"), (7, dt.date(2021, 3, 4), "20210304-7")],
        "pat_id bigint, appt_date date, encounter_key string")
    got = {r.rxa_set_id: r.encounter_key for r in drugs.attach_encounter(adm, visit_rows).collect()}
    assert got == {1: "20210304-7", 2: None, 3: None}

    empty = spark.createDataFrame([], "adm_start_ts timestamp_ntz")
    [hw] = drugs.high_water_mark(empty).collect()
    assert hw.watermark == TS(2010, 1, 1) and hw.prior_rows == 0


def test_watermark_is_strict_and_floor_row_is_lost(spark):
    adm = frame(spark, "pharm_adm", [
        {"rxa_set_id": 1, "version": 0, "rxo_set_id": 1, "adm_ts": TS(2010, 1, 1), "adm_code": 5, "status_enum": 3},
        {"rxa_set_id": 2, "version": 0, "rxo_set_id": 1, "adm_ts": TS(2012, 1, 1), "adm_code": 5, "status_enum": 3},
    ])
    empty = frame(spark, "drug", [])
    codes_mart = spark.createDataFrame([], "prs_id bigint, cpt_desc string")
    visit_rows = spark.createDataFrame([], "pat_id bigint, appt_date date, encounter_key string")
    args = (empty, frame(spark, "clinical_orders", []), frame(spark, "drug_code_map", []), codes_mart, visit_rows)
    first = drugs.build_drugs(adm, *args, None)
    assert [r.rxa_set_id for r in first.collect()] == [2]
    keyed = drugs.build_drugs(adm, *args, None, keyed=True)
    assert sorted(r.rxa_set_id for r in keyed.collect()) == [1, 2]
    assert drugs.build_drugs(adm, *args, first).count() == 0


# ---------------------------------------------------------------- graph

def test_components_follow_chains(spark):
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "d"), (6, "e"), (7, "E ")],
        "pat_id bigint, mrn string")
    norm = edges.select("pat_id", F.lower(F.rtrim("mrn")).alias("mrn"))
    got = {r.pat_id: r.component for r in bipartite_components(norm, "pat_id", "mrn").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 6: 6, 7: 6}


def test_sequence_splits_a_hot_group(spark):
    from martforge.operators.relational import sequence_within
    # one patient-day holds most rows, with tied times broken by set and id (made-up rows)
    rows = [(7, dt.date(2021, 3, 4), TS(2021, 3, 4, 8 + i % 5), i // 3, i) for i in range(600)]
    rows += [(p, dt.date(2021, 3, 4), TS(2021, 3, 4, 9), 1, 1000 + p) for p in range(1, 40)]
    df = spark.createDataFrame(rows, "pat_id bigint, appt_date date, appt_ts timestamp_ntz, "
                                     "sch_set_id bigint, sch_id bigint")
    got = {r.sch_id: r.seq for r in sequence_within(df, ["pat_id", "appt_date"],
                                                    ["appt_ts", "sch_set_id", "sch_id"], partitions=8).collect()}
    want = {}
    for key in {(r[0], r[1]) for r in rows}:
        group = sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: (r[2], r[3], r[4]))
        want.update({r[4]: i + 1 for i, r in enumerate(group)})
    assert got == want


def test_labels_resolve_per_column(spark):
    # a label dictionary and administrations, made up for the test
    labels = spark.createDataFrame([(1, "mg"), (2, "IV"), (3, "Chemo")], "obs_id bigint, label string")
    adm = spark.createDataFrame([(10, 1, 2, 3), (11, None, 9, 3)],
                                "rxa_set_id bigint, adm_units bigint, adm_route bigint, drug_type bigint")
    got = {r.rxa_set_id: (r.adm_units_label, r.adm_route_label, r.drug_type_label)
           for r in drugs.resolve_labels(adm, labels, {"adm_units": "adm_units_label",
                                                       "adm_route": "adm_route_label",
                                                       "drug_type": "drug_type_label"}).collect()}
    assert got == {10: ("mg", "IV", "Chemo"), 11: (None, None, "Chemo")}


def test_only_a_missing_mart_reads_as_empty(spark, scratch):
    store = MartStore(spark, os.path.join(scratch, "odd_marts"))
    assert store.read_full("patients").count() == store.read("visits").count() == 0
    store.replace("patients", store.read_full("patients"))
    (folder,) = glob.glob(store.path("patients") + "/*/*")
    spark.range(1).write.mode("overwrite").parquet(folder)
    with pytest.raises(SourceSchemaError):
        MartStore(spark, store.root).read_full("patients")


def test_lag_ignores_the_sessions_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2021-03-14 02:30:00' AS a, TIMESTAMP_NTZ '2021-03-14 03:30:00' AS b")
        assert row.select(hours_between("a", "b")).first()[0] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
