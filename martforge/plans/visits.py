"""Visits mart: captured appointment sets with description, duration,
encounter key and reporting facility; and the appointment reports.

An appointment set is one stable id over its schedule revisions. A set is
loaded when any revision is a captured appointment since the history floor,
of an admitted patient, for a schedulable activity; then every revision of
the set is loaded (one qualifying row admits its set). Loads are insert-only
by ``sch_set_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import (day_of, duration_hr_min, encounter_key, month_start,
                                          sql_ts, ts_literal)
from martforge.functions.text import equals_any, first_non_blank, match_key, sql_string
from martforge.operators.relational import dealt, new_rows, sequence_within
from martforge.plans.codes import CODES_MART_SQL, _classes, build_codes
from martforge.plans.patients import PATIENTS_MART_SQL, admitted_patient_ids, build_patients
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import SCHEDULE_STATUS
from martforge.session import materialize
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources, read_source


def is_captured(rules: MartRules = DEFAULT_RULES):
    return equals_any("status", rules.captured_statuses)


def captured_visit_sets(schedule: DataFrame, patients: DataFrame, codes: DataFrame,
                        rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Distinct set ids with a qualifying captured appointment."""
    activities = (codes.where(F.col("is_scheduling") == "Y")
                  .select(match_key("sch_activity").alias("_akey")).distinct())
    sets = (
        schedule.where(F.col("pat_id").isNotNull() & is_captured(rules)
                       & (F.col("appt_ts") >= ts_literal(rules.history_floor)))
        .select("sch_set_id", "pat_id", match_key("activity").alias("_akey"))
        .join(admitted_patient_ids(patients), "pat_id", "left_semi")
        .join(activities, "_akey", "left_semi")
        .select("sch_set_id")
    )
    return dealt(sets, schedule, "sch_set_id").distinct()


def facility(rules: MartRules = DEFAULT_RULES):
    """(facility_name, facility_id) struct: the first rule that holds wins; a NULL
    in a compared column fails that rule."""
    def pick(pair):
        return f"named_struct('name', {sql_string(pair[0])}, 'id', CAST({int(pair[1])} AS INT))"

    def key(column):
        return f"lower(rtrim(`{column}`))"

    def is_(column, value):
        return f"{key(column)} = {sql_string(value.rstrip(' ').lower())}"

    special = sql_string(rules.special_activity.lower())
    return F.expr(
        f"CASE WHEN {is_('dept', rules.satellite_dept)} AND {is_('location', rules.satellite_location)} "
        f"THEN {pick(rules.satellite_facility)} "
        f"WHEN {is_('dept', rules.radiation_dept)} AND {key('activity')} = {special} "
        f"THEN {pick(rules.special_facility)} "
        f"WHEN {is_('dept', rules.radiation_dept)} AND {key('activity')} <> {special} "
        f"THEN {pick(rules.radiation_facility)} "
        f"ELSE {pick(rules.default_facility)} END")


def with_descriptions(schedule: DataFrame, cpt: DataFrame) -> DataFrame:
    """Each appointment with each dictionary row of its activity (or alone),
    plus the readable description."""
    dictionary = cpt.select(match_key("hsp_code").alias("_hkey"), F.col("description").alias("_desc"))
    return (
        schedule.join(dictionary, match_key("activity") == F.col("_hkey"), "left")
        .withColumn("activity_desc", first_non_blank("_desc", "short_desc", "activity"))
    )


def visit_rows(schedule: DataFrame, cpt: DataFrame, rules: MartRules,
               run_ts: dt.datetime) -> DataFrame:
    fac = facility(rules)
    return (
        with_descriptions(schedule, cpt)
        .select(
            "pat_id",
            day_of("appt_ts").alias("appt_date"),
            "sch_set_id", "appt_ts", "activity", "activity_desc",
            F.col("location_id").alias("sch_loc"),
            F.col("staff_id").alias("provider_id"),
            duration_hr_min("duration").alias("duration_hr_min"),
            F.col("create_ts").alias("set_create_ts"),
            encounter_key("appt_ts", "pat_id").alias("encounter_key"),
            fac["name"].alias("facility_name"),
            fac["id"].alias("facility_id"),
            ts_literal(run_ts).alias("run_date"),
        )
        .distinct()
    )


def build_visits(schedule: DataFrame, cpt: DataFrame, patients: DataFrame, codes: DataFrame,
                 prior: DataFrame | None, rules: MartRules = DEFAULT_RULES,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """This run's new visits rows (the delta): qualifying sets absent from the
    prior mart, every revision of each."""
    sets = new_rows(captured_visit_sets(schedule, patients, codes, rules), prior, ["sch_set_id"])
    if prior is not None and not prior.isEmpty():  # few are new, and select their rows without a shuffle of all
        rows = materialize(schedule.join(materialize(sets, "sets-new"), "sch_set_id", "left_semi"), "revisions-new")
        return visit_rows(dealt(rows, rows, "sch_set_id"), cpt, rules, run_ts)
    return visit_rows(schedule.join(sets, "sch_set_id", "left_semi"), cpt, rules, run_ts)


def current_revision(schedule: DataFrame) -> DataFrame:
    """Per set: the latest revision (largest sch_id), revision count and the
    first revision's time. Aggregations only, so a huge set is still combined
    map-side."""
    latest = F.struct("sch_id", "pat_id", "appt_ts", "activity", "status")
    first = F.struct("sch_id", "appt_ts")
    return (
        schedule.groupBy("sch_set_id").agg(
            F.max(latest).alias("_last"), F.count(F.lit(1)).alias("revisions"),
            F.min(first).alias("_first"))
        .select("sch_set_id", "_last.sch_id", "_last.pat_id", "_last.appt_ts", "_last.activity",
                "_last.status", "revisions", F.col("_first.appt_ts").alias("first_appt_ts"))
    )


def with_current_status(schedule: DataFrame, history: DataFrame,
                        rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Every revision with the last status of its history, and whether that is
    the status stored with it."""
    last = history.groupBy("sch_id").agg(F.max(F.struct("status_ts", "sst_id", "status")).alias("_last"),
                                         F.count(F.lit(1)).alias("status_count"))
    kept = ["sch_id", "sch_set_id", "pat_id", "appt_ts", "activity"]
    return (
        schedule.select(*kept, F.col("status").alias("_stored")).join(last, "sch_id", "left")
        .select(*kept, "_stored", "_last.status", "_last.status_ts",
                F.coalesce("status_count", F.lit(0).cast("long")).alias("status_count"))
        .select(*kept, "status", "status_ts", "status_count",
                F.coalesce(is_captured(rules), F.lit(False)).alias("captured"),
                match_key("status").eqNullSafe(match_key("_stored")).alias("agrees"))
    )


def day_sequence(schedule: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Number each patient's captured appointments within a day by time."""
    rows = schedule.where(F.col("pat_id").isNotNull() & F.col("appt_ts").isNotNull()
                          & is_captured(rules)) \
        .select("sch_id", "pat_id", day_of("appt_ts").alias("appt_date"), "appt_ts", "sch_set_id")
    numbered = sequence_within(rows, ["pat_id", "appt_date"], ["appt_ts", "sch_set_id", "sch_id"])
    return numbered.select("sch_id", "pat_id", "appt_date", "appt_ts", "seq",
                           (F.col("seq") == 1).alias("is_first"))


def status_mix(schedule: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Monthly appointment outcomes per department, with the no-show share of
    appointments that were due (captured or no-show)."""
    def count_of(statuses):
        return F.count_if(F.coalesce(equals_any("status", statuses), F.lit(False)))

    classes = (list(rules.captured_statuses) + list(rules.cancelled_statuses)
               + list(rules.no_show_statuses) + list(rules.scheduled_statuses))
    mix = (
        schedule.where(F.col("appt_ts").isNotNull())
        .groupBy(month_start("appt_ts").alias("month"), F.upper(F.rtrim("dept")).alias("dept"))
        .agg(F.count(F.lit(1)).alias("appointments"),
             count_of(rules.captured_statuses).alias("captured"),
             count_of(rules.cancelled_statuses).alias("cancelled"),
             count_of(rules.no_show_statuses).alias("no_show"),
             count_of(rules.scheduled_statuses).alias("scheduled"),
             F.count_if(~F.coalesce(equals_any("status", classes), F.lit(False))).alias("other"))
    )
    due = F.col("captured") + F.col("no_show")
    return mix.withColumn("no_show_share", F.when(due > 0, F.col("no_show") / due))


# ---------------------------------------------------------------- queries

def _marts(spark: SparkSession, source_dir: str, rules: MartRules, run_ts: dt.datetime, mart_root: str | None = None):
    """Sources, and the patients and codes marts: as stored under ``mart_root``,
    or else computed once."""
    src = Sources(spark, source_dir)
    if mart_root is not None:
        store = MartStore(spark, mart_root)
        return src, store.read_full("patients"), store.read_full("codes")
    patients = materialize(build_patients(src.patient, src.ident, rules, run_ts))
    codes = materialize(build_codes(_classes(spark, source_dir, rules), run_ts))
    return src, patients, codes


def _visits(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES, run_ts: dt.datetime = DEFAULT_RUN_TS,
            mart_root: str | None = None):
    """Sources, patients, codes and the visits mart: stored, or as a first load builds it."""
    src, patients, codes = _marts(spark, source_dir, rules, run_ts, mart_root)
    if mart_root is not None:
        return src, patients, codes, MartStore(spark, mart_root).read("visits")
    return src, patients, codes, build_visits(src.schedule, src.cpt, patients, codes, None, rules, run_ts)


def captured_visit_sets_query(spark: SparkSession, source_dir: str,
                              rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Appointment sets the visits load admits."""
    src, patients, codes = _marts(spark, source_dir, rules, DEFAULT_RUN_TS)
    return captured_visit_sets(src.schedule, patients, codes, rules)


def visits_incremental_load(spark: SparkSession, source_dir: str,
                            run_ts: dt.datetime = DEFAULT_RUN_TS,
                            rules: MartRules = DEFAULT_RULES,
                            prior: DataFrame | None = None) -> DataFrame:
    """New visits rows against a prior mart (empty when not given)."""
    src, patients, codes = _marts(spark, source_dir, rules, run_ts)
    return build_visits(src.schedule, src.cpt, patients, codes, prior, rules, run_ts)


def appointment_encounter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient-day encounter key of every appointment."""
    s = Sources(spark, source_dir).schedule
    return s.select("sch_id", "pat_id", day_of("appt_ts").alias("appt_date"),
                    encounter_key("appt_ts", "pat_id").alias("encounter_key"))


def visit_facility_assignment(spark: SparkSession, source_dir: str,
                              rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Reporting facility of every appointment."""
    fac = facility(rules)
    return Sources(spark, source_dir).schedule.select(
        "sch_id", fac["name"].alias("facility_name"), fac["id"].alias("facility_id"))


def appointment_activity_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable activity description of every appointment."""
    src = Sources(spark, source_dir)
    return with_descriptions(src.schedule, src.cpt).select("sch_id", "activity", "activity_desc").distinct()


def appointment_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Durations in minutes as HH:MM text."""
    return Sources(spark, source_dir).schedule.select(
        "sch_id", "duration", duration_hr_min("duration").alias("duration_hr_min"))


def appointment_set_current_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current revision and status of each appointment set."""
    return current_revision(Sources(spark, source_dir).schedule)


def schedule_view_rebuild(spark: SparkSession, source_dir: str,
                          rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """The schedule with statuses resolved from their history."""
    history = read_source(spark, source_dir, "schedule_status", SCHEDULE_STATUS)
    return with_current_status(Sources(spark, source_dir).schedule, history, rules)


def appointment_status_mix(spark: SparkSession, source_dir: str,
                           rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Monthly captured, cancelled, no-show, scheduled and other appointments
    per department, and the no-show share."""
    return status_mix(Sources(spark, source_dir).schedule, rules)


def patient_day_visit_sequence(spark: SparkSession, source_dir: str,
                               rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Order of each patient's captured appointments within a day."""
    return day_sequence(Sources(spark, source_dir).schedule, rules)


# ---------------------------------------------------------------- reference SQL

def _l(values) -> str:
    return ", ".join("'" + v.rstrip(" ").lower() + "'" for v in values)


_R = DEFAULT_RULES
_CAPTURED = f"lower(rtrim(status, ' ')) IN ({_l(_R.captured_statuses)})"

CAPTURED_VISIT_SETS_SQL = f"""
SELECT DISTINCT s.sch_set_id FROM schedule s
WHERE s.pat_id IS NOT NULL AND lower(rtrim(s.status, ' ')) IN ({_l(_R.captured_statuses)})
  AND s.appt_ts >= {sql_ts(_R.history_floor)}
  AND s.pat_id IN (SELECT pat_id FROM ({PATIENTS_MART_SQL}) p WHERE is_valid = 'Y')
  AND lower(rtrim(s.activity, ' ')) IN (
      SELECT lower(rtrim(sch_activity, ' ')) FROM ({CODES_MART_SQL}) c WHERE is_scheduling = 'Y')
"""

def _facility_sql(part: int, prefix: str = "") -> str:
    """SQL CASE for the facility name (part 0) or id (part 1)."""
    r = _R
    dept, loc, act = (f"lower(rtrim({prefix}{c}, ' '))" for c in ("dept", "location", "activity"))

    def val(pair):
        return f"'{pair[0]}'" if part == 0 else str(pair[1])

    case = f"""CASE
  WHEN {dept} = '{r.satellite_dept.lower()}' AND {loc} = '{r.satellite_location.lower()}' THEN {val(r.satellite_facility)}
  WHEN {dept} = '{r.radiation_dept.lower()}' AND {act} = '{r.special_activity.lower()}' THEN {val(r.special_facility)}
  WHEN {dept} = '{r.radiation_dept.lower()}' AND {act} <> '{r.special_activity.lower()}' THEN {val(r.radiation_facility)}
  ELSE {val(r.default_facility)} END"""
    return case if part == 0 else f"CAST({case} AS INTEGER)"


_ACTIVITY_DESC = """CASE WHEN rtrim(c.description, ' ') <> '' THEN c.description
  WHEN rtrim(s.short_desc, ' ') <> '' THEN s.short_desc ELSE s.activity END"""
_ENCOUNTER = "strftime(s.appt_ts, '%Y%m%d') || '-' || CAST(s.pat_id AS VARCHAR)"
_DURATION = "CASE WHEN s.duration IS NOT NULL THEN printf('%02d:%02d', s.duration // 60, s.duration % 60) END"

VISIT_FACILITY_ASSIGNMENT_SQL = f"SELECT sch_id, {_facility_sql(0)} AS facility_name, {_facility_sql(1)} AS facility_id FROM schedule"

APPOINTMENT_ENCOUNTER_KEYS_SQL = f"SELECT s.sch_id, s.pat_id, CAST(s.appt_ts AS DATE) AS appt_date, {_ENCOUNTER} AS encounter_key FROM schedule s"

APPOINTMENT_DURATIONS_SQL = f"SELECT s.sch_id, s.duration, {_DURATION} AS duration_hr_min FROM schedule s"

APPOINTMENT_ACTIVITY_DESCRIPTIONS_SQL = f"""
SELECT DISTINCT s.sch_id, s.activity, {_ACTIVITY_DESC} AS activity_desc
FROM schedule s LEFT JOIN cpt c ON lower(rtrim(c.hsp_code, ' ')) = lower(rtrim(s.activity, ' '))
"""

VISITS_LOAD_SQL = f"""
SELECT DISTINCT s.pat_id, CAST(s.appt_ts AS DATE) AS appt_date, s.sch_set_id, s.appt_ts, s.activity,
  {_ACTIVITY_DESC} AS activity_desc, s.location_id AS sch_loc, s.staff_id AS provider_id,
  {_DURATION} AS duration_hr_min, s.create_ts AS set_create_ts, {_ENCOUNTER} AS encounter_key,
  {_facility_sql(0, "s.")} AS facility_name, {_facility_sql(1, "s.")} AS facility_id,
  {sql_ts(DEFAULT_RUN_TS)} AS run_date
FROM schedule s LEFT JOIN cpt c ON lower(rtrim(c.hsp_code, ' ')) = lower(rtrim(s.activity, ' '))
WHERE s.sch_set_id IN ({CAPTURED_VISIT_SETS_SQL})
"""

APPOINTMENT_SET_CURRENT_REVISION_SQL = """
SELECT s.sch_set_id, s.sch_id, s.pat_id, s.appt_ts, s.activity, s.status, g.revisions, f.appt_ts AS first_appt_ts
FROM schedule s
JOIN (SELECT sch_set_id, max(sch_id) AS last_id, min(sch_id) AS first_id, count(*) AS revisions
      FROM schedule GROUP BY sch_set_id) g ON g.sch_set_id = s.sch_set_id AND g.last_id = s.sch_id
JOIN schedule f ON f.sch_id = g.first_id
"""

PATIENT_DAY_VISIT_SEQUENCE_SQL = f"""
SELECT sch_id, pat_id, CAST(appt_ts AS DATE) AS appt_date, appt_ts,
  CAST(row_number() OVER (PARTITION BY pat_id, CAST(appt_ts AS DATE) ORDER BY appt_ts, sch_set_id, sch_id) AS INTEGER) AS seq,
  row_number() OVER (PARTITION BY pat_id, CAST(appt_ts AS DATE) ORDER BY appt_ts, sch_set_id, sch_id) = 1 AS is_first
FROM schedule WHERE pat_id IS NOT NULL AND appt_ts IS NOT NULL AND {_CAPTURED}
"""


def _status_in(values) -> str:
    return f"coalesce(lower(rtrim(status, ' ')) IN ({_l(values)}), false)"


APPOINTMENT_STATUS_MIX_SQL = f"""
SELECT date_trunc('month', appt_ts)::DATE AS month, upper(rtrim(dept, ' ')) AS dept, count(*) AS appointments,
  count(*) FILTER (WHERE {_status_in(_R.captured_statuses)}) AS captured,
  count(*) FILTER (WHERE {_status_in(_R.cancelled_statuses)}) AS cancelled,
  count(*) FILTER (WHERE {_status_in(_R.no_show_statuses)}) AS no_show,
  count(*) FILTER (WHERE {_status_in(_R.scheduled_statuses)}) AS scheduled,
  count(*) FILTER (WHERE NOT {_status_in(_R.captured_statuses + _R.cancelled_statuses + _R.no_show_statuses + _R.scheduled_statuses)}) AS other,
  CASE WHEN count(*) FILTER (WHERE {_status_in(_R.captured_statuses + _R.no_show_statuses)}) > 0
       THEN (count(*) FILTER (WHERE {_status_in(_R.no_show_statuses)}))
            / (count(*) FILTER (WHERE {_status_in(_R.captured_statuses + _R.no_show_statuses)})) END AS no_show_share
FROM schedule WHERE appt_ts IS NOT NULL GROUP BY 1, 2
"""

SCHEDULE_VIEW_REBUILD_SQL = f"""
WITH h AS (SELECT *, count(*) OVER (PARTITION BY sch_id) AS n FROM schedule_status
           QUALIFY row_number() OVER (PARTITION BY sch_id ORDER BY status_ts DESC NULLS LAST, sst_id DESC) = 1)
SELECT s.sch_id, s.sch_set_id, s.pat_id, s.appt_ts, s.activity, h.status, h.status_ts, coalesce(h.n, 0) AS status_count,
  coalesce(lower(rtrim(h.status, ' ')) IN ({", ".join("'" + v.lower() + "'" for v in DEFAULT_RULES.captured_statuses)}), false) AS captured,
  lower(rtrim(h.status, ' ')) IS NOT DISTINCT FROM lower(rtrim(s.status, ' ')) AS agrees
FROM schedule s LEFT JOIN h ON h.sch_id = s.sch_id
"""
