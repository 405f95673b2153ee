"""Gaps between the marts: visits without diagnoses, and drugs without a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.clinical import day_of, encounter_key, month_start
from martforge.operators.relational import left_join_skipping_nulls, unpivot_slots
from martforge.plans.charges import CHARGES_LOAD_SQL, SLOTS, _loads
from martforge.plans.drugs import DRUGS_WATERMARK_LOAD_SQL, build_drugs
from martforge.plans.orders import ORDERS_MART_SQL, build_orders
from martforge.plans.patients import VALID_PATIENTS_SQL, patient_admission
from martforge.plans.visits import APPOINTMENT_ENCOUNTER_KEYS_SQL, VISITS_LOAD_SQL, is_captured
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.marts import MartStore


def unmatched_drugs(drugs: DataFrame, visits: DataFrame, schedule: DataFrame, patients: DataFrame) -> DataFrame:
    """Administrations without a same-day visit, with what may explain each: is the
    patient admitted, which appointments were there that day, how far is a visit."""
    rows = drugs.where("encounter_key IS NULL").select("rxa_set_id", "adm_start_ts", "pat_id").distinct().withColumn("_day", day_of("adm_start_ts"))
    appointments = schedule.where("pat_id IS NOT NULL AND appt_ts IS NOT NULL").groupBy(
        F.col("pat_id").alias("_spat"), day_of("appt_ts").alias("_sday")).agg(
        F.count(F.lit(1)).alias("appointments"), F.array_sort(F.collect_set(F.upper(F.rtrim(F.coalesce("status", F.lit("")))))).alias("statuses"))
    # One pass by date over a patient's days gives the visits before and after each.
    days = (rows.where("pat_id IS NOT NULL").select("pat_id", "_day", F.lit(None).cast("date").alias("_visit"))
            .union(visits.where("pat_id IS NOT NULL AND appt_date IS NOT NULL").select("pat_id", "appt_date", "appt_date")).distinct())
    in_time = Window.partitionBy("pat_id").orderBy("_day")
    before = F.max("_visit").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("_visit").over(in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    near = days.withColumn("nearest_visit_days", F.least(F.date_diff("_day", before), F.date_diff(after, "_day"))).where("_visit IS NULL")
    near = near.select(F.col("pat_id").alias("_npat"), F.col("_day").alias("_nday"), "nearest_visit_days")
    admitted = patient_admission(patients).where("admitted").select(F.col("pat_id").alias("_apat"))
    for other, pairs in ((appointments, [("pat_id", "_spat"), ("_day", "_sday")]), (near, [("pat_id", "_npat"), ("_day", "_nday")]), (admitted, [("pat_id", "_apat")])):
        rows = left_join_skipping_nulls(rows, other, pairs, "rxa_set_id")
    return rows.select("rxa_set_id", "adm_start_ts", "pat_id", F.col("_apat").isNotNull().alias("admitted"),
                       F.coalesce("appointments", F.lit(0).cast("long")).alias("appointments"),
                       F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"), "nearest_visit_days")


def coding_gaps(visits: DataFrame, charges: DataFrame, schedule: DataFrame, topog: DataFrame, orders: DataFrame,
                rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """By month: encounters, those with a diagnosis from charges within 7 days, 30
    days and at any time, and those without one that an order could explain."""
    encounters = (schedule.where(is_captured(rules)).join(visits.select("sch_set_id").distinct(), "sch_set_id", "left_semi")
                  .select(encounter_key("appt_ts", "pat_id").alias("encounter_key"), day_of("appt_ts").alias("day"))
                  .where("encounter_key IS NOT NULL").distinct())
    coded = (unpivot_slots(charges, ["encounter_key", "chg_create_ts"], SLOTS, "tpg_id").join(topog.select("tpg_id"), "tpg_id", "left_semi")
             .groupBy("encounter_key").agg(day_of(F.min("chg_create_ts")).alias("coded_on")))
    ordered = orders.where("encounter_key IS NOT NULL").select("encounter_key", F.lit(True).alias("ordered")).distinct()
    late = F.date_diff("coded_on", "day")
    return (encounters.join(coded, "encounter_key", "left").join(ordered, "encounter_key", "left").groupBy(month_start("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("encounters"), F.count_if(late <= 7).alias("coded_7d"), F.count_if(late <= 30).alias("coded_30d"),
                 F.count("coded_on").alias("coded"), F.count_if(F.col("coded_on").isNull() & F.col("ordered")).alias("order_only")))


# ---------------------------------------------------------------- queries

def drugs_without_visit_reasons(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                                mart_root: str | None = None) -> DataFrame:
    """Why loaded administrations have no same-day visit."""
    src, patients, codes, visits, _ = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)
    drugs = (MartStore(spark, mart_root).read("drugs") if mart_root is not None else
             build_drugs(src.pharm_adm, src.drug, src.clinical_orders, src.drug_code_map, codes, visits, None, rules))
    return unmatched_drugs(drugs, visits, src.schedule, patients)


def diagnosis_capture_gaps(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                           mart_root: str | None = None) -> DataFrame:
    """How soon visits get diagnoses from charges, by month."""
    src, _, _, visits, charges = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)
    orders = build_orders(src.obs_req, src.clinical_orders, src.cpt, visits, rules)
    return coding_gaps(visits, charges, src.schedule, src.topog, orders, rules)


# ---------------------------------------------------------------- reference SQL

DRUGS_WITHOUT_VISIT_REASONS_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), p AS ({VALID_PATIENTS_SQL}),
d AS (SELECT DISTINCT rxa_set_id, adm_start_ts, pat_id FROM ({DRUGS_WATERMARK_LOAD_SQL}) WHERE encounter_key IS NULL),
s AS (SELECT pat_id, CAST(appt_ts AS DATE) AS day, count(*) AS n, list_sort(list(DISTINCT upper(rtrim(coalesce(status, ''), ' ')))) AS statuses
  FROM schedule GROUP BY ALL),
n AS (SELECT d.pat_id, CAST(d.adm_start_ts AS DATE) AS day, min(abs(date_diff('day', v.appt_date, CAST(d.adm_start_ts AS DATE)))) AS days
  FROM d JOIN v ON v.pat_id = d.pat_id GROUP BY ALL)
SELECT d.rxa_set_id, d.adm_start_ts, d.pat_id, coalesce(d.pat_id IN (SELECT pat_id FROM p WHERE admitted), false) AS admitted,
  coalesce(s.n, 0) AS appointments, coalesce(s.statuses, []) AS statuses, n.days AS nearest_visit_days
FROM d LEFT JOIN s ON s.pat_id = d.pat_id AND s.day = CAST(d.adm_start_ts AS DATE)
LEFT JOIN n ON n.pat_id = d.pat_id AND n.day = CAST(d.adm_start_ts AS DATE)
"""

_CAPTURED = ", ".join(f"'{s.lower()}'" for s in DEFAULT_RULES.captured_statuses)

DIAGNOSIS_CAPTURE_GAPS_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), c AS ({CHARGES_LOAD_SQL}), o AS ({ORDERS_MART_SQL}),
e AS (SELECT DISTINCT k.encounter_key, k.appt_date FROM ({APPOINTMENT_ENCOUNTER_KEYS_SQL}) k JOIN schedule s ON s.sch_id = k.sch_id
  WHERE k.encounter_key IS NOT NULL AND lower(rtrim(s.status, ' ')) IN ({_CAPTURED}) AND s.sch_set_id IN (SELECT sch_set_id FROM v)),
d AS (SELECT encounter_key, CAST(min(chg_create_ts) AS DATE) AS day FROM c WHERE EXISTS (
  SELECT 1 FROM topog t WHERE t.tpg_id IN (c.tpg_id1, c.tpg_id2, c.tpg_id3, c.tpg_id4)) GROUP BY encounter_key)
SELECT CAST(date_trunc('month', e.appt_date) AS DATE) AS month, count(*) AS encounters,
  count(*) FILTER (d.day <= e.appt_date + 7) AS coded_7d, count(*) FILTER (d.day <= e.appt_date + 30) AS coded_30d, count(d.day) AS coded,
  count(*) FILTER (d.day IS NULL AND e.encounter_key IN (SELECT encounter_key FROM o WHERE encounter_key IS NOT NULL)) AS order_only
FROM e LEFT JOIN d ON d.encounter_key = e.encounter_key GROUP BY ALL
"""
