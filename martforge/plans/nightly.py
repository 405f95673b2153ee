"""The nightly run: all six mart jobs for one run, in dependency order.

1. patients and codes (full refresh, sources only);
2. visits (needs patients and codes);
3. charges (needs visits) and drugs (needs codes and visits);
4. diagnoses (needs the charges mart after this run).

Each job reads the marts written earlier in the same run from storage (which
also cuts the lineage between jobs) and its own mart as it stood before the
run. Readers see a run's marts together, once all six are written. A stopped
run changes nothing and is repeated under the same ``run_id``; a run over a bad
extract can be undone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.charges import CHARGES_LOAD_SQL, build_charges
from martforge.plans.codes import CODES_MART_SQL, CodeClasses, build_codes
from martforge.plans.diagnoses import DIAGNOSES_LOAD_SQL, build_diagnoses
from martforge.plans.drugs import DRUGS_WATERMARK_LOAD_SQL, build_drugs
from martforge.plans.patients import PATIENTS_MART_SQL, build_patients
from martforge.plans.visits import VISITS_LOAD_SQL, build_visits
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.session import new_work_dir
from martforge.sources.marts import RUN_COLUMN, MartStore
from martforge.sources.tables import Sources

REFRESHED = ("patients", "codes")
INCREMENTAL = ("visits", "charges", "diagnoses", "drugs")


def run_patients_and_codes(src: Sources, store: MartStore, run_id: int, rules: MartRules, run_ts: dt.datetime) -> None:
    store.replace("patients", build_patients(src.patient, src.ident, rules, run_ts), run_id)
    classes = CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders, rules)
    store.replace("codes", build_codes(classes, run_ts), run_id)


def run_visits(src, store, run_id, rules, run_ts) -> None:
    delta = build_visits(src.schedule, src.cpt, store.read_full("patients"), store.read_full("codes"),
                         store.read("visits", other_than=run_id), rules, run_ts)
    store.write_run("visits", delta, run_id)


def run_charges(src, store, run_id, rules, run_ts) -> None:
    delta = build_charges(src.charge, src.schedule, src.topog, store.read_full("patients"),
                          store.read_full("codes"), store.read("visits", upto=run_id),
                          store.read("charges", other_than=run_id), rules, run_ts)
    store.write_run("charges", delta, run_id)


def run_drugs(src, store, run_id, rules, run_ts, keyed: bool = False) -> None:
    prior = store.read("drugs", other_than=run_id) if keyed else store.read("drugs", before=run_id)
    delta = build_drugs(src.pharm_adm, src.drug, src.clinical_orders, src.drug_code_map,
                        store.read_full("codes"), store.read("visits", upto=run_id),
                        prior, rules, run_ts, keyed=keyed, later=store.read("drugs", after=run_id))
    store.write_run("drugs", delta, run_id)


def run_diagnoses(src, store, run_id, rules, run_ts) -> None:
    delta = build_diagnoses(store.read("charges", upto=run_id), src.topog,
                            store.read("diagnoses", other_than=run_id), run_ts)
    store.write_run("diagnoses", delta, run_id)


def run_report(store: MartStore, run_id: int) -> DataFrame:
    """Per mart: rows after the run and rows this run wrote."""
    parts = []
    for mart in REFRESHED:
        df = store.read_full(mart)
        parts.append(df.agg(F.count(F.lit(1)).alias("mart_rows"))
                     .select(F.lit(mart).alias("mart"), "mart_rows", F.col("mart_rows").alias("run_rows")))
    for mart in INCREMENTAL:
        df = store.read_runs(mart, upto=run_id)
        parts.append(df.agg(F.count(F.lit(1)).alias("mart_rows"),
                            F.count_if(F.col(RUN_COLUMN) == run_id).alias("run_rows"))
                     .select(F.lit(mart).alias("mart"), "mart_rows", "run_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_nightly(spark: SparkSession, source_dir: str, mart_root: str, run_id: int,
                run_ts: dt.datetime, rules: MartRules = DEFAULT_RULES,
                keyed_drugs: bool = False) -> DataFrame:
    """Run all six mart jobs for ``run_id`` and return the size report."""
    store = MartStore(spark, mart_root)
    load_all(Sources(spark, source_dir), store, run_id, run_ts, rules, keyed_drugs)
    return run_report(store, run_id)


def load_all(src: Sources, store: MartStore, run_id: int, run_ts: dt.datetime,
             rules: MartRules = DEFAULT_RULES, keyed_drugs: bool = False) -> None:
    """The six jobs over given source tables."""
    with store.at_once():
        run_patients_and_codes(src, store, run_id, rules, run_ts)
        run_visits(src, store, run_id, rules, run_ts)
        run_charges(src, store, run_id, rules, run_ts)
        run_drugs(src, store, run_id, rules, run_ts, keyed=keyed_drugs)
        run_diagnoses(src, store, run_id, rules, run_ts)


def _job(spark: SparkSession, source_dir: str, mart_root: str | None, label: str):
    return Sources(spark, source_dir), MartStore(spark, mart_root or new_work_dir(spark, label))


def refresh_patients_mart(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                          run_ts: dt.datetime = DEFAULT_RUN_TS,
                          rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Replace the patients mart and return it as written."""
    src, store = _job(spark, source_dir, mart_root, "patients")
    store.replace("patients", build_patients(src.patient, src.ident, rules, run_ts))
    return store.read_full("patients")


def refresh_codes_mart(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                       run_ts: dt.datetime = DEFAULT_RUN_TS,
                       rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Replace the codes mart and return it as written."""
    src, store = _job(spark, source_dir, mart_root, "codes")
    classes = CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders, rules)
    store.replace("codes", build_codes(classes, run_ts))
    return store.read_full("codes")


def load_visits(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
                run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Refresh patients and codes, load visits for ``run_id``; return the
    visits delta feed of the run."""
    src, store = _job(spark, source_dir, mart_root, "visits")
    run_patients_and_codes(src, store, run_id, rules, run_ts)
    run_visits(src, store, run_id, rules, run_ts)
    return store.delta("visits", run_id)


def load_charges(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Run the jobs the charges load needs, then the charges load; return the
    charges delta feed of the run."""
    src, store = _job(spark, source_dir, mart_root, "charges")
    run_patients_and_codes(src, store, run_id, rules, run_ts)
    run_visits(src, store, run_id, rules, run_ts)
    run_charges(src, store, run_id, rules, run_ts)
    return store.delta("charges", run_id)


def load_diagnoses(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
                   run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Run the jobs the diagnoses load needs, then the diagnoses load; return
    the diagnoses delta feed of the run."""
    src, store = _job(spark, source_dir, mart_root, "diagnoses")
    run_patients_and_codes(src, store, run_id, rules, run_ts)
    run_visits(src, store, run_id, rules, run_ts)
    run_charges(src, store, run_id, rules, run_ts)
    run_diagnoses(src, store, run_id, rules, run_ts)
    return store.delta("diagnoses", run_id)


def load_drugs(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
               run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES,
               keyed: bool = False) -> DataFrame:
    """Run the jobs the drugs load needs, then the drugs load (watermark or
    keyed); return the rows this run appended."""
    src, store = _job(spark, source_dir, mart_root, "drugs")
    run_patients_and_codes(src, store, run_id, rules, run_ts)
    run_visits(src, store, run_id, rules, run_ts)
    run_drugs(src, store, run_id, rules, run_ts, keyed=keyed)
    return store.delta("drugs", run_id)


def load_drugs_keyed(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
                     run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """The drugs load that admits administration set ids new to the mart."""
    return load_drugs(spark, source_dir, mart_root, run_id, run_ts, rules, keyed=True)


def nightly_mart_run(spark: SparkSession, source_dir: str, run_id: int = 1,
                     run_ts: dt.datetime = DEFAULT_RUN_TS, mart_root: str | None = None,
                     rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """One nightly run into ``mart_root`` (a fresh folder under the shared
    checkpoint folder when not given)."""
    root = mart_root or new_work_dir(spark, "marts")
    return run_nightly(spark, source_dir, root, run_id, run_ts, rules)


# ---------------------------------------------------------------- reference SQL

def _report_sql() -> str:
    parts = [("patients", PATIENTS_MART_SQL), ("codes", CODES_MART_SQL), ("visits", VISITS_LOAD_SQL),
             ("charges", CHARGES_LOAD_SQL), ("diagnoses", DIAGNOSES_LOAD_SQL), ("drugs", DRUGS_WATERMARK_LOAD_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart, count(*) AS mart_rows, count(*) AS run_rows FROM ({sql}) x_{name}"
        for name, sql in parts)


NIGHTLY_MART_RUN_SQL = _report_sql()
