"""Correction of loaded rows: the marts follow charges voided, appointments moved
and administrations entered or changed after they were loaded.

Insert-only loads never touch a loaded row. A correction run finds the keys whose
source rows, or whose codes, patients or visits, have changed, builds the rows of
these keys anew and compares. What is gone is taken back, what is new is added,
and the rest keeps its files and its run date. Only changed keys are joined and
shuffled; the large tables are read through semi joins with the small key sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import day_of
from martforge.functions.text import match_key
from martforge.plans.changes import CHANGED_TABLES, read_next_extract, with_changes
from martforge.plans.charges import CHARGES_LOAD_SQL, build_charges
from martforge.plans.diagnoses import DIAGNOSES_LOAD_SQL, build_diagnoses
from martforge.plans.drugs import DRUGS_WATERMARK_LOAD_SQL, build_drugs
from martforge.plans.nightly import INCREMENTAL, REFRESHED, load_all, run_patients_and_codes
from martforge.plans.patients import admitted_patient_ids
from martforge.plans.visits import VISITS_LOAD_SQL, build_visits
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import MART_SCHEMAS, SOURCE_SCHEMAS
from martforge.session import materialize, new_work_dir
from martforge.sources.marts import MartStore, conform
from martforge.sources.tables import Sources


def in_one_only(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of one side that the other lacks, with ``added`` (true: only in
    ``new``). NULLs are equal and repeated rows count once."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return (both.groupBy(*old.columns).agg(F.bool_and("_new").alias("added"), F.bool_or("_new").alias("_any"))
            .where(F.col("added") == F.col("_any")).drop("_any"))


class Correction:
    """One correction run over a mart store."""

    def __init__(self, before: Sources, now: Sources, changed: dict[str, DataFrame], store: MartStore,
                 run_id: int, run_ts: dt.datetime, rules: MartRules):
        self.before, self.now, self.changed, self.store = before, now, changed, store
        self.run_id, self.run_ts, self.rules = run_id, run_ts, rules

    def _correct(self, mart: str, keys: DataFrame, rebuilt: DataFrame) -> None:
        """Replace the mart's rows of ``keys`` by ``rebuilt``, row by row."""
        loaded = self.store.read(mart, before=self.run_id).join(keys, keys.columns, "left_semi")
        compared = [c for c in MART_SCHEMAS[mart].names if c != "run_date"]
        both = loaded.withColumn("_new", F.lit(False)).unionByName(conform(rebuilt, mart).withColumn("_new", F.lit(True)))
        rows = (both.groupBy(*compared).agg(F.max("run_date").alias("run_date"), F.bool_and("_new").alias("_added"),
                                            F.bool_or("_new").alias("_stays")))
        rows = materialize(rows.where("_added OR NOT _stays"), f"{mart}-changes")
        self.store.remove_rows(mart, rows.where("NOT _added"), self.run_id)
        self.store.write_run(mart, rows.where("_added"), self.run_id)

    def _rows_now(self, table: str, keys: DataFrame) -> DataFrame:
        """The rows with one of ``keys`` in a source table after its changes. Changed
        rows are taken out of these few instead of out of the whole table."""
        changed, key = self.changed[table], CHANGED_TABLES[table][0]
        before = self.before[table].join(keys, keys.columns, "left_semi").join(changed.select(key), key, "left_anti")
        return before.unionByName(changed.join(keys, keys.columns, "left_semi"))

    def _changed_rows(self, mart: str, columns: list[str]) -> DataFrame:
        """Distinct ``columns`` of the rows that this run removed or added."""
        removed, added = self.store.removed(mart, self.run_id), self.store.delta(mart, self.run_id)
        return removed.select(*columns).unionByName(added.select(*columns)).distinct()

    def dictionaries(self) -> None:
        """Rebuild patients and codes and find what this changes for the loads."""
        old_patients, old_codes = (self.store.read_full(m, before=self.run_id) for m in ("patients", "codes"))
        run_patients_and_codes(self.now, self.store, self.run_id, self.rules, self.run_ts)
        self.patients, self.codes = self.store.read_full("patients"), self.store.read_full("codes")

        def activities(codes: DataFrame) -> DataFrame:
            return codes.where(F.col("is_scheduling") == "Y").select(match_key("sch_activity").alias("_akey"))

        self.changed_patients = materialize(
            in_one_only(admitted_patient_ids(old_patients), admitted_patient_ids(self.patients)).select("pat_id"), "patients-changed")
        self.changed_activities = materialize(in_one_only(activities(old_codes), activities(self.codes)).select("_akey"), "activities-changed")
        self.changed_codes = materialize(
            in_one_only(old_codes.drop("run_date"), self.codes.drop("run_date")).select("prs_id").distinct(), "codes-changed")

    def visits(self) -> None:
        """Sets with a changed revision, and sets whose patient or activity is now admitted or no longer.

        Changed rows count anyway, so the others are looked for in the table before its changes."""
        revisions = self.changed["schedule"]
        schedule = self.before.schedule.select("sch_set_id", "pat_id", match_key("activity").alias("_akey"))
        sets = materialize(
            revisions.select("sch_set_id")
            .unionByName(self.before.schedule.join(revisions.select("sch_id"), "sch_id", "left_semi").select("sch_set_id"))
            .unionByName(schedule.join(self.changed_patients, "pat_id", "left_semi").select("sch_set_id"))
            .unionByName(schedule.join(self.changed_activities, "_akey", "left_semi").select("sch_set_id"))
            .distinct(), "sets-changed")
        part = materialize(self._rows_now("schedule", sets), "schedule-part")
        self._correct("visits", sets, build_visits(
            part, self.now.cpt, self.patients, self.codes, None, self.rules, self.run_ts))

    def charges(self) -> None:
        """Changed charges, and charges whose visit, code or patient has changed."""
        sets = self._changed_rows("visits", ["sch_set_id"])
        revisions = (self.changed["schedule"].select("sch_id")
                     .unionByName(self.before.schedule.join(sets, "sch_set_id", "left_semi").select("sch_id")).distinct())
        charge = self.before.charge
        ids = materialize(
            self.changed["charge"].select("chg_id")
            .unionByName(charge.join(revisions, "sch_id", "left_semi").select("chg_id"))
            .unionByName(charge.join(self.changed_codes, "prs_id", "left_semi").select("chg_id"))
            .unionByName(charge.join(self.changed_patients, "pat_id", "left_semi").select("chg_id"))
            .distinct(), "charges-changed")
        part = materialize(self._rows_now("charge", ids), "charges-part")
        schedule = materialize(self._rows_now("schedule", part.select("sch_id").distinct()), "revisions-part")
        visits = self.store.read("visits", upto=self.run_id).join(schedule.select("sch_set_id").distinct(), "sch_set_id", "left_semi")
        self._correct("charges", ids, build_charges(
            part, schedule, self.now.topog, self.patients, self.codes, visits, None, self.rules, self.run_ts))

    def diagnoses(self) -> None:
        """The patient-days whose charges have changed."""
        days = materialize(self._changed_rows("charges", ["pat_id", "appt_date"]), "days-changed")
        charges = self.store.read("charges", upto=self.run_id).join(days, ["pat_id", "appt_date"], "left_semi")
        self._correct("diagnoses", days, build_diagnoses(charges, self.now.topog, None, self.run_ts))

    def drugs(self) -> None:
        """Changed administrations, and those whose same-day visit or code has changed."""
        pharm_adm = self.before.pharm_adm
        days = self._changed_rows("visits", ["pat_id", "appt_date"])
        ids = materialize(
            self.changed["pharm_adm"].select("rxa_set_id")
            .unionByName(pharm_adm.withColumn("appt_date", day_of("adm_ts")).join(days, ["pat_id", "appt_date"], "left_semi").select("rxa_set_id"))
            .unionByName(pharm_adm.join(self.changed_codes, "prs_id", "left_semi").select("rxa_set_id"))
            .distinct(), "administrations-changed")
        part = materialize(self._rows_now("pharm_adm", ids), "administrations-part")
        orders = self.now.clinical_orders.join(part.select("orc_set_id").distinct(), "orc_set_id", "left_semi")
        visits = self.store.read("visits", upto=self.run_id).join(part.select("pat_id").distinct(), "pat_id", "left_semi")
        self._correct("drugs", ids, build_drugs(
            part, self.now.drug, orders, self.now.drug_code_map, self.codes, visits, None, self.rules, self.run_ts))

    def report(self) -> DataFrame:
        """Rows kept, removed and added for each mart."""
        def size(df: DataFrame, mart: str, kept: int, removed: int, added: int) -> DataFrame:
            n = F.count(F.lit(1))
            return df.agg((n * kept).alias("kept_rows"), (n * removed).alias("removed_rows"), (n * added).alias("added_rows")).withColumn("mart", F.lit(mart))

        out = None
        for mart in INCREMENTAL:
            for part in (size(self.store.read(mart, before=self.run_id), mart, 1, 0, 0),
                         size(self.store.removed(mart, self.run_id), mart, -1, 1, 0), size(self.store.delta(mart, self.run_id), mart, 0, 0, 1)):
                out = part if out is None else out.unionByName(part)
        return out.groupBy("mart").agg(*[F.sum(c).alias(c) for c in ("kept_rows", "removed_rows", "added_rows")])


def correct_marts(src: Sources, extract: DataFrame, store: MartStore, run_id: int, run_ts: dt.datetime,
                  rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Bring the marts into line with ``src`` after the changes of ``extract``.

    The removed and the added rows of a mart are published as ``store.removed`` and
    ``store.delta`` of this run. All marts change together at the end. A stopped run
    has changed nothing, and a repeated one starts from the marts before it."""
    changed, now = with_changes(src, extract)
    run = Correction(src, now, changed, store, run_id, run_ts, rules)
    with store.at_once():
        run.dictionaries()
        run.visits()
        run.charges()
        run.diagnoses()
        run.drugs()
    return run.report()


def load_two_runs(src: Sources, extract: DataFrame, store: MartStore, run_id: int, rules: MartRules = DEFAULT_RULES) -> None:
    """The run before ``run_id`` over the sources, and ``run_id`` a day later over their changes."""
    load_all(src, store, run_id - 1, DEFAULT_RUN_TS, rules)
    load_all(with_changes(src, extract)[1], store, run_id, DEFAULT_RUN_TS + dt.timedelta(days=1), rules)


def mart_correction_run(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 2,
                        run_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(days=1), rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Correct the marts under ``mart_root`` by the next extract. Without a folder,
    the marts are loaded first, from the sources before these changes."""
    src = Sources(spark, source_dir)
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        load_all(src, store, run_id - 1, DEFAULT_RUN_TS, rules)
    return correct_marts(src, read_next_extract(spark, source_dir), store, run_id, run_ts, rules)


def misplaced_charges(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """Loaded charges under no key of a visit of their own patient, although the
    patient has a visit that day: its key, and its appointment set if there is one."""
    visits = visits.where("encounter_key IS NOT NULL")
    owners = visits.select("encounter_key", F.col("pat_id").alias("_owner")).distinct()
    misplaced = (charges.select("chg_id", "pat_id", "appt_date", "encounter_key").distinct().join(owners, "encounter_key", "left")
                 .groupBy("chg_id", "pat_id", "appt_date")
                 .agg(F.bool_or(F.coalesce(F.col("_owner") == F.col("pat_id"), F.lit(False))).alias("_own"),
                      F.bool_or(F.col("_owner").isNotNull()).alias("wrong_patient")).where("NOT _own"))
    days = visits.groupBy("pat_id", "appt_date", "encounter_key").agg(
        F.count_distinct("sch_set_id").alias("visit_sets"), F.min("sch_set_id").alias("_set"))
    return misplaced.join(days, ["pat_id", "appt_date"]).select(
        "chg_id", "pat_id", "appt_date", "encounter_key", "visit_sets", F.expr("CASE WHEN visit_sets = 1 THEN _set END").alias("sch_set_id"), "wrong_patient")


def relink_charges(src: Sources, store: MartStore, run_id: int, run_ts: dt.datetime, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Give misplaced charges the key of their patient's visit that day, bring the
    diagnoses into line, and return these charges. Nothing else of a charge changes."""
    charges = store.read("charges", before=run_id)
    found = materialize(misplaced_charges(charges, store.read("visits")), "misplaced")
    moved = charges.drop("encounter_key").join(found.select("chg_id", "encounter_key"), "chg_id")
    run = Correction(src, src, {}, store, run_id, run_ts, rules)
    with store.at_once():
        run._correct("charges", found.select("chg_id"), moved)
        run.diagnoses()
    return found


def charge_visit_relink_run(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 2,
                            run_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(days=1), rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Relink the charges of the marts under ``mart_root``. Without a folder, the
    marts are loaded first."""
    src = Sources(spark, source_dir)
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        load_all(src, store, run_id - 1, DEFAULT_RUN_TS, rules)
    return relink_charges(src, store, run_id, run_ts, rules)


def undo_run(store: MartStore, run_id: int) -> DataFrame:
    """Undo a run and report each mart's rows before and after. The sources play no
    part in it, so a bad extract can't either."""
    def sizes(name: str) -> DataFrame:
        out = None
        for mart in (*REFRESHED, *INCREMENTAL):
            df = store.read_full(mart) if mart in REFRESHED else store.read(mart)
            part = df.agg(F.count(F.lit(1)).alias(name)).withColumn("mart", F.lit(mart))
            out = part if out is None else out.unionByName(part)
        return out

    before = sizes("rows_before")  # reads the folders of now, whatever counts later
    store.undo(run_id)
    return before.join(sizes("rows_after"), "mart").select("mart", "rows_before", "rows_after")


def mart_rollback_run(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 2,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Undo the latest run of the marts under ``mart_root``. Without a folder, two
    runs are loaded first, the second over the sources after the next extract."""
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        load_two_runs(Sources(spark, source_dir), read_next_extract(spark, source_dir), store, run_id, rules)
    return undo_run(store, run_id)


# ---------------------------------------------------------------- reference SQL

def _changed_table_sql(name: str) -> str:
    """The table ``name`` after the next extract."""
    keys, required = CHANGED_TABLES[name]
    columns = ", ".join(SOURCE_SCHEMAS[name].names)
    filled = " AND ".join(f"{c} IS NOT NULL" for c in [*keys, *required])
    changes = (f"SELECT {columns} FROM main.next_extract WHERE source = '{name}' AND {filled} "
               f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY change_id DESC) = 1")
    return (f"{name} AS (SELECT {columns} FROM main.{name} o WHERE NOT EXISTS (SELECT 1 FROM ({changes}) c WHERE "
            + " AND ".join(f"c.{k} = o.{k}" for k in keys) + f") UNION ALL SELECT * FROM ({changes}))")


NEXT_SOURCES_SQL = "WITH " + ",\n".join(_changed_table_sql(name) for name in CHANGED_TABLES)


def _difference_sql(mart: str, load: str) -> str:
    old = f"SELECT * EXCLUDE (run_date) FROM ({load})"
    new = f"SELECT * EXCLUDE (run_date) FROM ({NEXT_SOURCES_SQL} SELECT * FROM ({load}))"
    return (f"SELECT '{mart}' AS mart, (SELECT count(*) FROM (({old}) INTERSECT ({new}))) AS kept_rows, "
            f"(SELECT count(*) FROM (({old}) EXCEPT ({new}))) AS removed_rows, (SELECT count(*) FROM (({new}) EXCEPT ({old}))) AS added_rows")


MART_CORRECTION_RUN_SQL = "\nUNION ALL\n".join(_difference_sql(mart, load) for mart, load in (
    ("visits", VISITS_LOAD_SQL), ("charges", CHARGES_LOAD_SQL), ("diagnoses", DIAGNOSES_LOAD_SQL), ("drugs", DRUGS_WATERMARK_LOAD_SQL)))

CHARGE_VISIT_RELINK_RUN_SQL = f"""
WITH v AS (SELECT * FROM ({VISITS_LOAD_SQL}) WHERE encounter_key IS NOT NULL), c AS ({CHARGES_LOAD_SQL}),
own AS (SELECT DISTINCT c.chg_id FROM c JOIN v ON v.encounter_key = c.encounter_key AND v.pat_id = c.pat_id),
m AS (SELECT chg_id, pat_id, appt_date, max(encounter_key IN (SELECT encounter_key FROM v)) AS wrong_patient
  FROM c WHERE chg_id NOT IN (SELECT chg_id FROM own) GROUP BY ALL)
SELECT m.chg_id, m.pat_id, m.appt_date, max(v.encounter_key) AS encounter_key, count(DISTINCT v.sch_set_id) AS visit_sets,
  CASE WHEN count(DISTINCT v.sch_set_id) = 1 THEN max(v.sch_set_id) END AS sch_set_id, m.wrong_patient
FROM m JOIN v ON v.pat_id = m.pat_id AND v.appt_date = m.appt_date GROUP BY m.chg_id, m.pat_id, m.appt_date, m.wrong_patient
"""
