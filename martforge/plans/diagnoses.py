"""Diagnoses mart: distinct diagnoses per patient and day, from the four
diagnosis slots of the charges mart; and the diagnosis reports.

Candidates are distinct per encounter key, but the insert-only load skips a
candidate when the prior mart already holds the same patient, day and
diagnosis (NULLs never match), so two encounter keys on one patient-day give
two rows when loaded together and one when loaded apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import sql_ts, ts_literal
from martforge.functions.text import starts_with_ci
from martforge.operators.relational import dealt, new_rows, unpivot_slots
from martforge.plans.charges import CHARGES_LOAD_SQL, SLOTS, _loads
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.marts import MartStore

KEY = ["pat_id", "appt_date", "tpg_id"]


def daily_candidates(charges: DataFrame, topog: DataFrame) -> DataFrame:
    """Distinct (encounter, patient, day, diagnosis) over the four slots,
    restricted to diagnoses in the dictionary."""
    dictionary = topog.select("tpg_id", "diag_code", F.col("description").alias("diag_desc"))
    slots = (unpivot_slots(charges, ["encounter_key", "pat_id", "appt_date"], SLOTS, "tpg_id")
             .where(F.col("tpg_id").isNotNull())
             .select("encounter_key", "pat_id", "appt_date", "tpg_id"))
    return (
        dealt(slots, charges, *KEY)
        .distinct()
        .join(dictionary, "tpg_id", "inner")
        .select("encounter_key", "pat_id", "appt_date", "tpg_id", "diag_code", "diag_desc")
    )


def build_diagnoses(charges: DataFrame, topog: DataFrame, prior: DataFrame | None,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """This run's new diagnoses rows (the delta)."""
    new = new_rows(daily_candidates(charges, topog), prior, KEY)
    return new.select("pat_id", "appt_date", "encounter_key", "tpg_id", "diag_code", "diag_desc",
                      ts_literal(run_ts).alias("run_date"))


def prevalence(diagnoses: DataFrame) -> DataFrame:
    return (diagnoses.groupBy(F.upper(F.rtrim("diag_code")).alias("diag_code"))
            .agg(F.count_distinct("pat_id").alias("patients"),
                 F.count_distinct("pat_id", "appt_date").alias("patient_days"),
                 F.min("appt_date").alias("first_date"), F.max("appt_date").alias("last_date")))


def first_diagnosis(diagnoses: DataFrame) -> DataFrame:
    """Earliest diagnosis day per patient, its smallest diagnosis id and the
    number of distinct diagnoses that day."""
    first = (diagnoses.groupBy("pat_id")
             .agg(F.min(F.struct("appt_date", "tpg_id", "diag_code")).alias("_f")))
    that_day = (
        diagnoses.join(first.select("pat_id", F.col("_f.appt_date").alias("appt_date")),
                       ["pat_id", "appt_date"], "left_semi")
        .groupBy("pat_id").agg(F.count_distinct("tpg_id").alias("diagnoses_that_day"))
    )
    return (first.join(that_day, "pat_id", "left")
            .select("pat_id", F.col("_f.appt_date").alias("first_date"), F.col("_f.tpg_id").alias("tpg_id"),
                    F.col("_f.diag_code").alias("diag_code"),
                    F.coalesce("diagnoses_that_day", F.lit(0).cast("long")).alias("diagnoses_that_day")))


def drug_cohort(diagnoses: DataFrame, drugs: DataFrame, prefix: str = "C50",
                window_days: int = 90) -> DataFrame:
    """Patients given a drug within ``window_days`` after their first diagnosis
    with the code prefix."""
    index = (diagnoses.where(starts_with_ci("diag_code", prefix))
             .groupBy("pat_id").agg(F.min("appt_date").alias("index_date")))
    given = drugs.select("pat_id", "adm_date", "adm_code").where(F.col("adm_date").isNotNull())
    return (
        index.join(given, "pat_id", "inner")
        .where((F.col("adm_date") >= F.col("index_date"))
               & (F.col("adm_date") <= F.date_add("index_date", window_days)))
        .groupBy("pat_id", "index_date")
        .agg(F.min("adm_date").alias("first_drug_date"), F.count_distinct("adm_code").alias("drugs"))
    )


# ---------------------------------------------------------------- queries

def diagnoses_on_empty(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                       run_ts: dt.datetime = DEFAULT_RUN_TS, mart_root: str | None = None):
    src, _, _, visits, charges = _loads(spark, source_dir, rules, run_ts, mart_root)
    if mart_root is not None:
        return src, visits, charges, MartStore(spark, mart_root).read("diagnoses")
    return src, visits, charges, build_diagnoses(charges, src.topog, None, run_ts)


def daily_diagnoses(spark: SparkSession, source_dir: str,
                    rules: MartRules = DEFAULT_RULES,
                    mart_root: str | None = None) -> DataFrame:
    """Distinct diagnoses per encounter, patient and day from the loaded charges."""
    src, _, _, _, charges = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)
    return daily_candidates(charges, src.topog)


def diagnoses_incremental_load(spark: SparkSession, source_dir: str,
                               run_ts: dt.datetime = DEFAULT_RUN_TS,
                               rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """New diagnoses rows on empty marts."""
    return diagnoses_on_empty(spark, source_dir, rules, run_ts)[3]


def diagnosis_prevalence(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES,
                         mart_root: str | None = None) -> DataFrame:
    """Patients, patient-days and date range per diagnosis code."""
    return prevalence(diagnoses_on_empty(spark, source_dir, rules, mart_root=mart_root)[3])


def first_diagnosis_per_patient(spark: SparkSession, source_dir: str,
                                rules: MartRules = DEFAULT_RULES,
                                mart_root: str | None = None) -> DataFrame:
    """Each patient's earliest recorded diagnosis."""
    return first_diagnosis(diagnoses_on_empty(spark, source_dir, rules, mart_root=mart_root)[3])


# ---------------------------------------------------------------- reference SQL

DAILY_DIAGNOSES_SQL = f"""
WITH ch AS ({CHARGES_LOAD_SQL}),
s AS (SELECT encounter_key, pat_id, appt_date, tpg_id1 AS tpg_id FROM ch UNION
      SELECT encounter_key, pat_id, appt_date, tpg_id2 FROM ch UNION
      SELECT encounter_key, pat_id, appt_date, tpg_id3 FROM ch UNION
      SELECT encounter_key, pat_id, appt_date, tpg_id4 FROM ch)
SELECT s.encounter_key, s.pat_id, s.appt_date, s.tpg_id, t.diag_code, t.description AS diag_desc
FROM s JOIN topog t ON t.tpg_id = s.tpg_id
"""

DIAGNOSES_LOAD_SQL = f"""
SELECT pat_id, appt_date, encounter_key, tpg_id, diag_code, diag_desc, {sql_ts(DEFAULT_RUN_TS)} AS run_date
FROM ({DAILY_DIAGNOSES_SQL}) d
"""

DIAGNOSIS_PREVALENCE_SQL = f"""
SELECT upper(rtrim(diag_code, ' ')) AS diag_code, count(DISTINCT pat_id) AS patients,
  count(DISTINCT (pat_id, appt_date)) AS patient_days, min(appt_date) AS first_date, max(appt_date) AS last_date
FROM ({DIAGNOSES_LOAD_SQL}) d GROUP BY 1
"""

FIRST_DIAGNOSIS_PER_PATIENT_SQL = f"""
WITH d AS ({DIAGNOSES_LOAD_SQL}),
f AS (SELECT pat_id, min(appt_date) AS first_date FROM d GROUP BY pat_id),
g AS (SELECT f.pat_id, f.first_date, min(d.tpg_id) AS tpg_id, count(DISTINCT d.tpg_id) AS diagnoses_that_day
      FROM f JOIN d ON d.pat_id = f.pat_id AND d.appt_date = f.first_date GROUP BY f.pat_id, f.first_date)
SELECT g.pat_id, g.first_date, g.tpg_id, t.diag_code, g.diagnoses_that_day
FROM g LEFT JOIN topog t ON t.tpg_id = g.tpg_id
"""
