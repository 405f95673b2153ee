"""Charges mart: new finalised, billable charges with their visit, code,
diagnoses and encounter key; and the charge reports.

A charge names a schedule revision (possibly an old one); the revision gives
the appointment set, and the set gives the visits rows. A charge without a
visit gets a charge-specific encounter key from its creation day. Loads are
insert-only by ``chg_id``: the anti join against the prior mart runs first,
so only new charges are enriched.

Join keys are the raw nullable ids, so the many charges without an
appointment never meet on a shared default key; their set id becomes 0 only
after the joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import (charge_fallback_key, day_of, hours_between,
                                          micros_between, month_start, sql_ts, ts_literal)
from martforge.functions.text import equals_any, match_key
from martforge.operators.relational import dealt, left_join_skipping_nulls, new_rows, role_lookup, unpivot_slots
from martforge.plans.codes import CODES_MART_SQL
from martforge.plans.patients import PATIENTS_MART_SQL, admitted_patient_ids, build_patients
from martforge.plans.visits import (CAPTURED_VISIT_SETS_SQL, VISITS_LOAD_SQL, _marts, _visits,
                                    captured_visit_sets, is_captured)
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.session import materialize
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources

SLOTS = ["tpg_id1", "tpg_id2", "tpg_id3", "tpg_id4"]
MODIFIERS = ["modifier1", "modifier2", "modifier3", "modifier4"]


def finalised_charges(charge: DataFrame, patients: DataFrame,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Reviewed, not void, exported charges since the floor of admitted patients.

    Three-valued logic as written: a NULL flag or date fails its test."""
    c = F.col
    return (
        charge.where((c("reviewed") == 1) & (c("void") == 0)
                     & ((c("prof_exported") == 1) | (c("tech_exported") == 1))
                     & (c("proc_ts") >= ts_literal(rules.history_floor)))
        .join(admitted_patient_ids(patients), "pat_id", "left_semi")
    )


def visit_bridge(charge: DataFrame, schedule: DataFrame) -> DataFrame:
    """Charge -> appointment set through the named (possibly stale) revision.

    Adds ``_set`` (raw, NULL when unlinked) and ``sch_set_id`` (0 when unlinked)."""
    revisions = schedule.select(F.col("sch_id").alias("_rev"), F.col("sch_set_id").alias("_set"))
    return (left_join_skipping_nulls(charge, revisions, [("sch_id", "_rev")], "chg_id").drop("_rev")
            .withColumn("sch_set_id", F.coalesce(F.col("_set"), F.lit(0).cast("long"))))


def bridge_report(charge: DataFrame, schedule: DataFrame) -> DataFrame:
    latest = schedule.groupBy(F.col("sch_set_id").alias("_set")).agg(F.max("sch_id").alias("_last"))
    linked = F.col("sch_set_id") != 0
    return (
        left_join_skipping_nulls(visit_bridge(charge.select("chg_id", "sch_id"), schedule),
                                 latest.withColumnRenamed("_set", "_lset"), [("_set", "_lset")], "chg_id")
        .select("chg_id", "sch_id", "sch_set_id", linked.alias("linked"),
                (linked & (F.col("sch_id") != F.col("_last"))).alias("stale"))
    )


def encounter_keys(charge: DataFrame, schedule: DataFrame, visits: DataFrame) -> DataFrame:
    """Each charge with every visit key of its set, or its fallback key."""
    set_keys = (visits.where(F.col("encounter_key").isNotNull())
                .select(F.col("sch_set_id").alias("_vset"), F.col("encounter_key").alias("_vkey"))
                .distinct())
    bridged = visit_bridge(charge.select("chg_id", "sch_id", "create_ts", "pat_id"), schedule)
    return (
        left_join_skipping_nulls(bridged, set_keys, [("_set", "_vset")], "chg_id")
        .select("chg_id",
                F.coalesce("_vkey", charge_fallback_key("create_ts", "chg_id", "pat_id")).alias("encounter_key"),
                F.col("_vkey").isNotNull().alias("from_visit"))
    )


def diagnosis_slots(charge: DataFrame, topog: DataFrame) -> DataFrame:
    dictionary = topog.select(F.col("tpg_id"), F.col("diag_code"), F.col("description").alias("diag_desc"))
    return (
        unpivot_slots(charge, ["chg_id"], SLOTS, "tpg_id")
        .where(F.col("tpg_id").isNotNull())
        .join(dictionary, "tpg_id", "left")
        .select("chg_id", F.col("slot").cast("int").alias("slot"), "tpg_id", "diag_code", "diag_desc")
    )


def new_charges(charge: DataFrame, patients: DataFrame, prior: DataFrame, rules: MartRules) -> DataFrame:
    """Source rows of the finalised charges that the prior mart lacks.

    Only ids are compared with the history. The few that are new then select
    their rows, so a load doesn't shuffle and sort every charge ever made."""
    ids = new_rows(finalised_charges(charge, patients, rules).select("chg_id"), prior, ["chg_id"]).distinct()
    ids = materialize(ids.withColumnRenamed("chg_id", "_new"), "charges-new")
    return materialize(charge.join(ids, F.col("chg_id").eqNullSafe(F.col("_new")), "left_semi"), "charges-new")


def build_charges(charge: DataFrame, schedule: DataFrame, topog: DataFrame, patients: DataFrame,
                  codes: DataFrame, visits: DataFrame, prior: DataFrame | None,
                  rules: MartRules = DEFAULT_RULES,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """This run's new charges rows (the delta).

    Every ``chg_id`` stands once in ``charge``, so the rows are distinct if codes
    and visits are; these are narrower than the result."""
    if prior is not None and not prior.isEmpty():
        charge = new_charges(charge, patients, prior, rules)
        schedule = schedule.join(charge.select("sch_id"), "sch_id", "left_semi")
    new = finalised_charges(charge, patients, rules)
    billable = (codes.where(F.col("is_billing") == "Y")
                .select(F.col("prs_id").alias("_code"), "cpt_code", "cpt_desc", "proc_name", "proc_cat").distinct())
    visit_cols = visits.select(
        F.col("sch_set_id").alias("_vset"), F.col("appt_ts").alias("_appt_ts"),
        F.col("activity").alias("_activity"), F.col("sch_loc").alias("_sch_loc"),
        F.col("provider_id").alias("_provider"), F.col("encounter_key").alias("_vkey"))
    visit_cols = dealt(visit_cols.repartition("_vset"), schedule, "_vset").distinct()  # one shuffle serves this and the join
    # Revisions meet the visits first: they are narrower than charges, which then move once.
    revisions = schedule.select(F.col("sch_id").alias("_rev"), F.col("sch_set_id").alias("_set"))
    revisions = left_join_skipping_nulls(revisions, visit_cols, [("_set", "_vset")], "_rev")
    # The code's texts join last, so that no shuffle carries them.
    billed = new.join(billable.select("_code"), F.col("prs_id") == F.col("_code"), "left_semi")
    enriched = left_join_skipping_nulls(billed, dealt(revisions, charge, "_rev"), [("sch_id", "_rev")], "chg_id")
    enriched = enriched.join(billable, F.col("prs_id") == F.col("_code"), "inner")
    enriched = role_lookup(enriched, topog, "tpg_id", "diag_code",
                           {slot: f"diag_code{i}" for i, slot in enumerate(SLOTS, start=1)})
    return enriched.select(
        F.col("pat_id"), day_of("proc_ts").alias("appt_date"),
        F.coalesce("_vkey", charge_fallback_key("create_ts", "chg_id", "pat_id")).alias("encounter_key"),
        F.coalesce("_set", F.lit(0).cast("long")).alias("sch_set_id"),
        F.col("_appt_ts").alias("appt_ts"), F.col("_activity").alias("activity"),
        F.col("_sch_loc").alias("sch_loc"), F.col("_provider").alias("sch_provider_id"),
        F.col("pat_id").alias("chg_pat_id"), "chg_id", "prs_id", "cpt_code", "cpt_desc",
        "proc_name", "proc_cat", *MODIFIERS, "days_units",
        F.col("staff_id").alias("chg_provider_id"), "rend_fac_id",
        "diag_code1", "diag_code2", "diag_code3", "diag_code4", *SLOTS,
        F.col("create_ts").alias("chg_create_ts"), ts_literal(run_ts).alias("run_date"),
    )


def without_visit(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """Loaded charges whose set is 0 or has no visits row.

    Set 0 (no appointment, a large share of charges) qualifies by itself and
    skips the anti join, so it never becomes one hot join key."""
    sets = visits.select("sch_set_id").distinct()
    cols = ["chg_id", "pat_id", "prs_id", "appt_date"]
    unlinked = (charges.where(F.col("sch_set_id") == 0)
                .select(*cols, F.lit("no_schedule").alias("reason")))
    missing = (charges.where(F.col("sch_set_id") != 0).join(sets, "sch_set_id", "left_anti")
               .select(*cols, F.lit("set_not_in_visits").alias("reason")))
    return unlinked.unionByName(missing).distinct()


def responsible_providers(charges: DataFrame, visits: DataFrame) -> DataFrame:
    """Who charged for each visit, how often, and whether the schedule names them."""
    scheduled = visits.select("sch_set_id", "provider_id", F.lit(True).alias("scheduled")).distinct()
    return (
        charges.where((F.col("sch_set_id") != 0) & F.col("chg_provider_id").isNotNull())
        .groupBy("sch_set_id", F.col("chg_provider_id").alias("provider_id"))
        .agg(F.count_distinct("chg_id").alias("charges"))
        .join(visits.select("sch_set_id").distinct(), "sch_set_id", "left_semi")
        .join(scheduled, ["sch_set_id", "provider_id"], "left")
        .withColumn("scheduled", F.coalesce("scheduled", F.lit(False)))
    )


def billable_volume(charges: DataFrame) -> DataFrame:
    """Monthly charges, units and patients per warehouse category."""
    per_charge = charges.select(month_start("appt_date").alias("month"), "proc_cat", "chg_id",
                                "pat_id", "days_units").distinct()
    return per_charge.groupBy("month", "proc_cat").agg(
        F.count_distinct("chg_id").alias("charges"),
        F.sum("days_units").alias("units"),
        F.count_distinct("pat_id").alias("patients"))


def facility_summary(finalised: DataFrame) -> DataFrame:
    return finalised.groupBy(F.year("proc_ts").alias("year"), "rend_fac_id").agg(
        F.count(F.lit(1)).alias("charges"), F.count_distinct("pat_id").alias("patients"),
        F.sum("days_units").alias("units"))


def entry_lag(charge: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    lag = micros_between("proc_ts", "create_ts")
    late = lag > F.lit(rules.late_charge_hours * 3_600_000_000)
    return (
        charge.where(F.col("proc_ts").isNotNull() & F.col("create_ts").isNotNull())
        .select(month_start("proc_ts").alias("month"), lag.alias("_lag"), late.alias("_late"))
        .groupBy("month").agg(
            F.count(F.lit(1)).alias("charges"),
            F.count_if("_late").alias("late_charges"),
            F.floor(F.max("_lag") / F.lit(86_400_000_000)).cast("long").alias("max_lag_days"),
            (F.avg("_lag") / F.lit(3_600_000_000.0)).alias("mean_lag_hours"))
    )


def modifier_usage(charge: DataFrame) -> DataFrame:
    used = (unpivot_slots(charge, ["chg_id"], MODIFIERS, "_m")
            .select("chg_id", F.upper(F.rtrim("_m")).alias("modifier"))
            .where(F.col("modifier").isNotNull() & (F.col("modifier") != "")))
    return used.groupBy("modifier").agg(F.count(F.lit(1)).alias("uses"),
                                        F.count_distinct("chg_id").alias("charges"))


def patient_mismatch(charge: DataFrame, schedule: DataFrame) -> DataFrame:
    appts = schedule.where(F.col("pat_id").isNotNull()).select(
        F.col("sch_id").alias("_sid"), F.col("pat_id").alias("sch_pat_id"), "sch_set_id",
        day_of("appt_ts").alias("appt_date"))
    return (
        charge.where(F.col("sch_id").isNotNull())
        .join(appts, F.col("sch_id") == F.col("_sid"), "inner")
        .where(F.col("sch_pat_id") != F.col("pat_id"))
        .select("chg_id", "pat_id", "sch_id", "sch_pat_id", "sch_set_id",
                day_of("proc_ts").alias("proc_date"), "appt_date")
    )


def unbilled_sets(schedule: DataFrame, captured_sets: DataFrame, finalised: DataFrame,
                  rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Captured sets that no finalised charge points at, with the set's latest
    captured appointment."""
    billed = (visit_bridge(finalised.where(F.col("sch_id").isNotNull()).select("chg_id", "sch_id"), schedule)
              .where(F.col("_set").isNotNull()).select(F.col("_set").alias("sch_set_id")).distinct())
    latest = (
        schedule.where(is_captured(rules) & F.col("pat_id").isNotNull())
        .join(captured_sets, "sch_set_id", "left_semi")
        .groupBy("sch_set_id")
        .agg(F.max(F.struct("appt_ts", "sch_id", "pat_id", "activity")).alias("_r"))
    )
    return (captured_sets.join(billed, "sch_set_id", "left_anti")
            .join(latest, "sch_set_id", "inner")
            .select("sch_set_id", "_r.pat_id", "_r.appt_ts", "_r.activity"))


def daily_workload(schedule: DataFrame, charge: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    appts = (schedule.where(F.col("staff_id").isNotNull() & F.col("appt_ts").isNotNull() & is_captured(rules))
             .groupBy("staff_id", day_of("appt_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("appointments")))
    charged = (charge.where(F.col("staff_id").isNotNull() & F.col("proc_ts").isNotNull())
               .groupBy("staff_id", day_of("proc_ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("charges")))
    return (appts.join(charged, ["staff_id", "day"], "full")
            .select("staff_id", "day",
                    F.coalesce("appointments", F.lit(0).cast("long")).alias("appointments"),
                    F.coalesce("charges", F.lit(0).cast("long")).alias("charges")))


def lag_quantiles(charge: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 entry lag per year (Greenwald-Khanna sketches,
    merged across tasks)."""
    lag = hours_between("proc_ts", "create_ts")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        charge.where(F.col("proc_ts").isNotNull() & F.col("create_ts").isNotNull())
        .groupBy(F.year("proc_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("charges"), q.alias("_q"))
        .select("year", "charges", F.col("_q")[0].alias("p50_hours"),
                F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))
    )


def approx_patients(charge: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact charge count and approximate distinct patients per code and month.

    Uses mergeable HLL sketches: small groups stay in the sketch's exact list
    and set modes, large ones have a relative error of about 1%, and the
    per-task sketches merge without shuffling patient ids."""
    sketch = F.hll_sketch_agg(F.col("pat_id"), lg_config_k)
    return (
        charge.where(F.col("proc_ts").isNotNull())
        .groupBy("prs_id", month_start("proc_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("charges"), sketch.alias("_sketch"))
        .select("prs_id", "month", "charges",
                F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias("approx_patients"))
    )


# ---------------------------------------------------------------- queries

def _loads(spark: SparkSession, source_dir: str, rules: MartRules, run_ts: dt.datetime, mart_root: str | None = None):
    """Sources and the patients, codes, visits and charges marts: as stored under
    ``mart_root``, or as a first load builds them."""
    src, patients, codes, visits = _visits(spark, source_dir, rules, run_ts, mart_root)
    if mart_root is not None:
        return src, patients, codes, visits, MartStore(spark, mart_root).read("charges")
    visits = materialize(visits)
    charges = build_charges(src.charge, src.schedule, src.topog, patients, codes, visits, None,
                            rules, run_ts)
    return src, patients, codes, visits, charges


def finalised_charges_query(spark: SparkSession, source_dir: str,
                            rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Finalised charges of admitted patients since the floor."""
    src = Sources(spark, source_dir)
    patients = build_patients(src.patient, src.ident, rules)
    return finalised_charges(src.charge, patients, rules).select("chg_id", "pat_id", "prs_id", "proc_ts")


def charge_visit_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointment set of each charge, and whether it names a stale revision."""
    src = Sources(spark, source_dir)
    return bridge_report(src.charge, src.schedule)


def charge_encounter_keys(spark: SparkSession, source_dir: str,
                          rules: MartRules = DEFAULT_RULES,
                          mart_root: str | None = None) -> DataFrame:
    """Visit encounter keys of each charge, or its fallback key."""
    src, _, _, visits = _visits(spark, source_dir, rules, mart_root=mart_root)
    return encounter_keys(src.charge, src.schedule, visits)


def charge_diagnosis_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis slots of each charge as rows."""
    src = Sources(spark, source_dir)
    return diagnosis_slots(src.charge, src.topog)


def charges_incremental_load(spark: SparkSession, source_dir: str,
                             run_ts: dt.datetime = DEFAULT_RUN_TS,
                             rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """New charges rows on empty marts."""
    return _loads(spark, source_dir, rules, run_ts)[4]


def charges_without_visit(spark: SparkSession, source_dir: str,
                          rules: MartRules = DEFAULT_RULES,
                          mart_root: str | None = None) -> DataFrame:
    """Loaded charges carrying a fallback key, and why."""
    _, _, _, visits, charges = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)
    return without_visit(charges, visits)


def visit_responsible_providers(spark: SparkSession, source_dir: str,
                                rules: MartRules = DEFAULT_RULES,
                                mart_root: str | None = None) -> DataFrame:
    """Providers responsible for each visit, by its charges."""
    _, _, _, visits, charges = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)
    return responsible_providers(charges, visits)


def monthly_billable_volume(spark: SparkSession, source_dir: str,
                            rules: MartRules = DEFAULT_RULES,
                            mart_root: str | None = None) -> DataFrame:
    """Monthly billable volume per warehouse category."""
    return billable_volume(_loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)[4])


def rendering_facility_summary(spark: SparkSession, source_dir: str,
                               rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Yearly finalised charges, patients and units per rendering facility."""
    src = Sources(spark, source_dir)
    patients = build_patients(src.patient, src.ident, rules)
    return facility_summary(finalised_charges(src.charge, patients, rules))


def charge_entry_lag(spark: SparkSession, source_dir: str,
                     rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Monthly charge entry lag and late entries."""
    return entry_lag(Sources(spark, source_dir).charge, rules)


def charge_modifier_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use of each billing modifier across the four slots."""
    return modifier_usage(Sources(spark, source_dir).charge)


def charge_patient_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges linked to another patient's appointment."""
    src = Sources(spark, source_dir)
    return patient_mismatch(src.charge, src.schedule)


def captured_visits_without_charges(spark: SparkSession, source_dir: str,
                                    rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Captured appointment sets that were never billed."""
    src, patients, codes = _marts(spark, source_dir, rules, DEFAULT_RUN_TS)
    sets = captured_visit_sets(src.schedule, patients, codes, rules)
    return unbilled_sets(src.schedule, sets, finalised_charges(src.charge, patients, rules), rules)


def provider_daily_workload(spark: SparkSession, source_dir: str,
                            rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Captured appointments and charges per staff member and day."""
    src = Sources(spark, source_dir)
    return daily_workload(src.schedule, src.charge, rules)


def charge_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate entry-lag percentiles per year."""
    return lag_quantiles(Sources(spark, source_dir).charge)


def approx_patients_per_code_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients per charged code and month."""
    return approx_patients(Sources(spark, source_dir).charge)


# ---------------------------------------------------------------- reference SQL

_R = DEFAULT_RULES
_FLOOR = sql_ts(_R.history_floor)

FINALISED_CHARGES_SQL = f"""
SELECT chg_id, pat_id, prs_id, proc_ts FROM charge
WHERE reviewed = 1 AND void = 0 AND (prof_exported = 1 OR tech_exported = 1) AND proc_ts >= {_FLOOR}
  AND pat_id IN (SELECT pat_id FROM ({PATIENTS_MART_SQL}) p WHERE is_valid = 'Y')
"""

CHARGE_VISIT_BRIDGE_SQL = """
SELECT c.chg_id, c.sch_id, coalesce(s.sch_set_id, 0) AS sch_set_id,
  coalesce(s.sch_set_id, 0) <> 0 AS linked,
  coalesce(s.sch_set_id, 0) <> 0 AND c.sch_id <> m.last_id AS stale
FROM charge c LEFT JOIN schedule s ON s.sch_id = c.sch_id
LEFT JOIN (SELECT sch_set_id, max(sch_id) AS last_id FROM schedule GROUP BY sch_set_id) m ON m.sch_set_id = s.sch_set_id
"""

_FALLBACK = ("coalesce(strftime(c.create_ts, '%Y%m%d'), '') || '-' || coalesce(CAST(c.chg_id AS VARCHAR), '')"
             " || '-' || coalesce(CAST(c.pat_id AS VARCHAR), '')")

CHARGE_ENCOUNTER_KEYS_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}),
k AS (SELECT DISTINCT c.chg_id, v.encounter_key
      FROM charge c JOIN schedule s ON s.sch_id = c.sch_id JOIN v ON v.sch_set_id = s.sch_set_id
      WHERE v.encounter_key IS NOT NULL)
SELECT chg_id, encounter_key, true AS from_visit FROM k
UNION ALL
SELECT c.chg_id, {_FALLBACK}, false FROM charge c WHERE c.chg_id NOT IN (SELECT chg_id FROM k)
"""

CHARGE_DIAGNOSIS_SLOTS_SQL = """
WITH s AS (
  SELECT chg_id, 1 AS slot, tpg_id1 AS tpg_id FROM charge UNION ALL
  SELECT chg_id, 2, tpg_id2 FROM charge UNION ALL
  SELECT chg_id, 3, tpg_id3 FROM charge UNION ALL
  SELECT chg_id, 4, tpg_id4 FROM charge)
SELECT s.chg_id, s.slot, s.tpg_id, t.diag_code, t.description AS diag_desc
FROM s LEFT JOIN topog t ON t.tpg_id = s.tpg_id WHERE s.tpg_id IS NOT NULL
"""


def _charges_sql(run_ts: dt.datetime) -> str:
    return f"""
WITH v AS ({VISITS_LOAD_SQL}),
codes AS ({CODES_MART_SQL}),
f AS (SELECT * FROM charge WHERE chg_id IN (SELECT chg_id FROM ({FINALISED_CHARGES_SQL}) x))
SELECT DISTINCT c.pat_id, CAST(c.proc_ts AS DATE) AS appt_date,
  coalesce(v.encounter_key, {_FALLBACK}) AS encounter_key,
  coalesce(s.sch_set_id, 0) AS sch_set_id, v.appt_ts, v.activity, v.sch_loc, v.provider_id AS sch_provider_id,
  c.pat_id AS chg_pat_id, c.chg_id, c.prs_id, k.cpt_code, k.cpt_desc, k.proc_name, k.proc_cat,
  c.modifier1, c.modifier2, c.modifier3, c.modifier4, c.days_units, c.staff_id AS chg_provider_id, c.rend_fac_id,
  t1.diag_code AS diag_code1, t2.diag_code AS diag_code2, t3.diag_code AS diag_code3, t4.diag_code AS diag_code4,
  c.tpg_id1, c.tpg_id2, c.tpg_id3, c.tpg_id4, c.create_ts AS chg_create_ts, {sql_ts(run_ts)} AS run_date
FROM f c
JOIN codes k ON k.prs_id = c.prs_id AND k.is_billing = 'Y'
LEFT JOIN schedule s ON s.sch_id = c.sch_id
LEFT JOIN v ON v.sch_set_id = s.sch_set_id
LEFT JOIN topog t1 ON t1.tpg_id = c.tpg_id1
LEFT JOIN topog t2 ON t2.tpg_id = c.tpg_id2
LEFT JOIN topog t3 ON t3.tpg_id = c.tpg_id3
LEFT JOIN topog t4 ON t4.tpg_id = c.tpg_id4
"""


CHARGES_LOAD_SQL = _charges_sql(DEFAULT_RUN_TS)

CHARGES_WITHOUT_VISIT_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), ch AS ({CHARGES_LOAD_SQL})
SELECT DISTINCT chg_id, pat_id, prs_id, appt_date,
  CASE WHEN sch_set_id = 0 THEN 'no_schedule' ELSE 'set_not_in_visits' END AS reason
FROM ch WHERE sch_set_id NOT IN (SELECT sch_set_id FROM v)
"""

VISIT_RESPONSIBLE_PROVIDERS_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}), ch AS ({CHARGES_LOAD_SQL})
SELECT sch_set_id, chg_provider_id AS provider_id, count(DISTINCT chg_id) AS charges,
  EXISTS (SELECT 1 FROM v WHERE v.sch_set_id = ch.sch_set_id AND v.provider_id = ch.chg_provider_id) AS scheduled
FROM ch WHERE sch_set_id <> 0 AND chg_provider_id IS NOT NULL AND sch_set_id IN (SELECT sch_set_id FROM v)
GROUP BY ALL
"""

MONTHLY_BILLABLE_VOLUME_SQL = f"""
WITH ch AS ({CHARGES_LOAD_SQL}),
d AS (SELECT DISTINCT date_trunc('month', appt_date)::DATE AS month, proc_cat, chg_id, pat_id, days_units FROM ch)
SELECT month, proc_cat, count(DISTINCT chg_id) AS charges, sum(days_units) AS units, count(DISTINCT pat_id) AS patients
FROM d GROUP BY month, proc_cat
"""

RENDERING_FACILITY_SUMMARY_SQL = f"""
SELECT CAST(year(c.proc_ts) AS INTEGER) AS year, c.rend_fac_id, count(*) AS charges,
  count(DISTINCT c.pat_id) AS patients, sum(c.days_units) AS units
FROM charge c WHERE c.chg_id IN (SELECT chg_id FROM ({FINALISED_CHARGES_SQL}) f)
GROUP BY ALL
"""

CHARGE_ENTRY_LAG_SQL = f"""
SELECT date_trunc('month', proc_ts)::DATE AS month, count(*) AS charges,
  count(*) FILTER (WHERE epoch_us(create_ts) - epoch_us(proc_ts) > {_R.late_charge_hours} * 3600000000) AS late_charges,
  CAST(floor(max(epoch_us(create_ts) - epoch_us(proc_ts)) / 86400000000) AS BIGINT) AS max_lag_days,
  avg(epoch_us(create_ts) - epoch_us(proc_ts)) / 3600000000.0 AS mean_lag_hours
FROM charge WHERE proc_ts IS NOT NULL AND create_ts IS NOT NULL GROUP BY 1
"""

CHARGE_MODIFIER_USAGE_SQL = """
WITH m AS (
  SELECT chg_id, upper(rtrim(modifier1, ' ')) AS modifier FROM charge UNION ALL
  SELECT chg_id, upper(rtrim(modifier2, ' ')) FROM charge UNION ALL
  SELECT chg_id, upper(rtrim(modifier3, ' ')) FROM charge UNION ALL
  SELECT chg_id, upper(rtrim(modifier4, ' ')) FROM charge)
SELECT modifier, count(*) AS uses, count(DISTINCT chg_id) AS charges
FROM m WHERE modifier IS NOT NULL AND modifier <> '' GROUP BY modifier
"""

CHARGE_PATIENT_MISMATCH_SQL = """
SELECT c.chg_id, c.pat_id, c.sch_id, s.pat_id AS sch_pat_id, s.sch_set_id,
  CAST(c.proc_ts AS DATE) AS proc_date, CAST(s.appt_ts AS DATE) AS appt_date
FROM charge c JOIN schedule s ON s.sch_id = c.sch_id
WHERE s.pat_id IS NOT NULL AND s.pat_id <> c.pat_id
"""

CAPTURED_VISITS_WITHOUT_CHARGES_SQL = f"""
WITH sets AS ({CAPTURED_VISIT_SETS_SQL}),
billed AS (SELECT DISTINCT s.sch_set_id FROM charge c JOIN schedule s ON s.sch_id = c.sch_id
           WHERE c.chg_id IN (SELECT chg_id FROM ({FINALISED_CHARGES_SQL}) f)),
r AS (SELECT sch_set_id, pat_id, appt_ts, activity,
        row_number() OVER (PARTITION BY sch_set_id ORDER BY appt_ts DESC NULLS LAST, sch_id DESC) AS rn
      FROM schedule WHERE pat_id IS NOT NULL
        AND lower(rtrim(status, ' ')) IN ({", ".join("'" + v.lower() + "'" for v in _R.captured_statuses)}))
SELECT r.sch_set_id, r.pat_id, r.appt_ts, r.activity FROM r
WHERE r.rn = 1 AND r.sch_set_id IN (SELECT sch_set_id FROM sets)
  AND r.sch_set_id NOT IN (SELECT sch_set_id FROM billed)
"""

PROVIDER_DAILY_WORKLOAD_SQL = f"""
WITH a AS (SELECT staff_id, CAST(appt_ts AS DATE) AS day, count(*) AS n FROM schedule
           WHERE staff_id IS NOT NULL AND appt_ts IS NOT NULL
             AND lower(rtrim(status, ' ')) IN ({", ".join("'" + v.lower() + "'" for v in _R.captured_statuses)})
           GROUP BY ALL),
c AS (SELECT staff_id, CAST(proc_ts AS DATE) AS day, count(*) AS n FROM charge
      WHERE staff_id IS NOT NULL AND proc_ts IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.staff_id, c.staff_id) AS staff_id, coalesce(a.day, c.day) AS day,
  coalesce(a.n, 0) AS appointments, coalesce(c.n, 0) AS charges
FROM a FULL JOIN c ON a.staff_id = c.staff_id AND a.day = c.day
"""
