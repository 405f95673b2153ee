"""Cross-mart summaries: per patient, per encounter, and a diagnosis-to-drug
research cohort, all read from the visits, charges, diagnoses and drugs
marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.charges import CHARGES_LOAD_SQL, _loads
from martforge.plans.diagnoses import DIAGNOSES_LOAD_SQL, build_diagnoses, drug_cohort
from martforge.plans.drugs import DRUGS_WATERMARK_LOAD_SQL, build_drugs
from martforge.plans.patients import VALID_PATIENTS_SQL, patient_admission
from martforge.plans.visits import VISITS_LOAD_SQL
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.session import materialize
from martforge.sources.marts import MartStore


class MartSet:
    """Patients and the four incremental marts: as stored under ``mart_root``, or
    as a first load builds them."""

    def __init__(self, spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, mart_root: str | None = None):
        if mart_root is not None:
            store = MartStore(spark, mart_root)
            self.patients = store.read_full("patients")
            self.visits, self.charges, self.diagnoses, self.drugs = map(store.read, ("visits", "charges", "diagnoses", "drugs"))
            return
        src, patients, codes, visits, charges = _loads(spark, source_dir, rules, run_ts)
        charges = materialize(charges)
        self.patients, self.visits, self.charges = patients, visits, charges
        self.diagnoses = build_diagnoses(charges, src.topog, None, run_ts)
        self.drugs = build_drugs(src.pharm_adm, src.drug, src.clinical_orders, src.drug_code_map,
                                 codes, visits, None, rules, run_ts)


def patient_activity(patients: DataFrame, visits: DataFrame, charges: DataFrame,
                     diagnoses: DataFrame, drugs: DataFrame) -> DataFrame:
    admitted = patient_admission(patients).where(F.col("admitted")).select("pat_id")
    v = visits.groupBy("pat_id").agg(F.min("appt_date").alias("first_visit_date"),
                                     F.max("appt_date").alias("last_visit_date"),
                                     F.count_distinct("sch_set_id").alias("visit_sets"))
    c = charges.groupBy("pat_id").agg(F.count_distinct("chg_id").alias("charges"))
    d = diagnoses.groupBy("pat_id").agg(F.count_distinct("tpg_id").alias("diagnoses"))
    a = drugs.groupBy("pat_id").agg(F.count_distinct("rxa_set_id", "adm_start_ts").alias("administrations"))
    counts = ["visit_sets", "charges", "diagnoses", "administrations"]
    return (admitted.join(v, "pat_id", "left").join(c, "pat_id", "left").join(d, "pat_id", "left")
            .join(a, "pat_id", "left")
            .select("pat_id", "first_visit_date", "last_visit_date",
                    *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in counts]))


def encounter_activity(visits: DataFrame, charges: DataFrame, diagnoses: DataFrame,
                       drugs: DataFrame) -> DataFrame:
    """Tagged (key, kind, id) rows from the four marts, each kept once, then
    counted per key and kind."""
    def tagged(df, kind, id_col, ts_col=None):
        ident = F.struct(F.col(id_col).cast("long").alias("id"),
                         (F.col(ts_col) if ts_col else F.lit(None).cast("timestamp_ntz")).alias("ts"))
        return df.where(F.col("encounter_key").isNotNull()).select(
            "encounter_key", F.lit(kind).alias("kind"), ident.alias("item"))

    rows = (tagged(visits, "v", "sch_set_id").unionByName(tagged(charges, "c", "chg_id"))
            .unionByName(tagged(diagnoses, "d", "tpg_id"))
            .unionByName(tagged(drugs, "a", "rxa_set_id", "adm_start_ts")))

    def n(kind):
        return F.count_if(F.col("kind") == kind)

    return rows.distinct().groupBy("encounter_key").agg(
        n("v").alias("visit_sets"), n("c").alias("charges"), n("d").alias("diagnoses"),
        n("a").alias("administrations"))


# ---------------------------------------------------------------- queries

def patient_activity_summary(spark: SparkSession, source_dir: str,
                             rules: MartRules = DEFAULT_RULES,
                             mart_root: str | None = None) -> DataFrame:
    """Per admitted patient: visit dates and counts across the marts."""
    m = MartSet(spark, source_dir, rules, mart_root=mart_root)
    return patient_activity(m.patients, m.visits, m.charges, m.diagnoses, m.drugs)


def encounter_summary(spark: SparkSession, source_dir: str,
                      rules: MartRules = DEFAULT_RULES,
                      mart_root: str | None = None) -> DataFrame:
    """Per encounter key: sets, charges, diagnoses and administrations sharing it."""
    m = MartSet(spark, source_dir, rules, mart_root=mart_root)
    return encounter_activity(m.visits, m.charges, m.diagnoses, m.drugs)


def diagnosis_drug_cohort(spark: SparkSession, source_dir: str, prefix: str = "C50",
                          window_days: int = 90, rules: MartRules = DEFAULT_RULES,
                          mart_root: str | None = None) -> DataFrame:
    """Patients treated within a window after their first diagnosis with a code prefix."""
    m = MartSet(spark, source_dir, rules, mart_root=mart_root)
    return drug_cohort(m.diagnoses, m.drugs, prefix, window_days)


# ---------------------------------------------------------------- reference SQL

PATIENT_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS ({VALID_PATIENTS_SQL}), v AS ({VISITS_LOAD_SQL}), c AS ({CHARGES_LOAD_SQL}),
d AS ({DIAGNOSES_LOAD_SQL}), a AS ({DRUGS_WATERMARK_LOAD_SQL}),
vv AS (SELECT pat_id, min(appt_date) AS f, max(appt_date) AS l, count(DISTINCT sch_set_id) AS n FROM v GROUP BY pat_id),
cc AS (SELECT pat_id, count(DISTINCT chg_id) AS n FROM c GROUP BY pat_id),
dd AS (SELECT pat_id, count(DISTINCT tpg_id) AS n FROM d GROUP BY pat_id),
aa AS (SELECT pat_id, count(DISTINCT (rxa_set_id, adm_start_ts)) AS n FROM a GROUP BY pat_id)
SELECT p.pat_id, vv.f AS first_visit_date, vv.l AS last_visit_date, coalesce(vv.n, 0) AS visit_sets,
  coalesce(cc.n, 0) AS charges, coalesce(dd.n, 0) AS diagnoses, coalesce(aa.n, 0) AS administrations
FROM p LEFT JOIN vv ON vv.pat_id = p.pat_id LEFT JOIN cc ON cc.pat_id = p.pat_id
LEFT JOIN dd ON dd.pat_id = p.pat_id LEFT JOIN aa ON aa.pat_id = p.pat_id
WHERE p.admitted
"""

ENCOUNTER_SUMMARY_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), c AS ({CHARGES_LOAD_SQL}), d AS ({DIAGNOSES_LOAD_SQL}), a AS ({DRUGS_WATERMARK_LOAD_SQL}),
k AS (SELECT encounter_key FROM v UNION SELECT encounter_key FROM c UNION SELECT encounter_key FROM d
      UNION SELECT encounter_key FROM a)
SELECT k.encounter_key,
  (SELECT count(DISTINCT sch_set_id) FROM v WHERE v.encounter_key = k.encounter_key) AS visit_sets,
  (SELECT count(DISTINCT chg_id) FROM c WHERE c.encounter_key = k.encounter_key) AS charges,
  (SELECT count(DISTINCT tpg_id) FROM d WHERE d.encounter_key = k.encounter_key) AS diagnoses,
  (SELECT count(DISTINCT (rxa_set_id, adm_start_ts)) FROM a WHERE a.encounter_key = k.encounter_key) AS administrations
FROM k WHERE k.encounter_key IS NOT NULL
"""

DIAGNOSIS_DRUG_COHORT_SQL = f"""
WITH d AS ({DIAGNOSES_LOAD_SQL}), a AS ({DRUGS_WATERMARK_LOAD_SQL}),
i AS (SELECT pat_id, min(appt_date) AS index_date FROM d WHERE starts_with(lower(diag_code), 'c50') GROUP BY pat_id)
SELECT i.pat_id, i.index_date, min(a.adm_date) AS first_drug_date, count(DISTINCT a.adm_code) AS drugs
FROM i JOIN a ON a.pat_id = i.pat_id AND a.adm_date BETWEEN i.index_date AND i.index_date + INTERVAL 90 DAY
GROUP BY i.pat_id, i.index_date
"""
