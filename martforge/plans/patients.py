"""Patients mart: every patient with MRN, display name and a validity flag.

A patient row is joined to each of its MRN rows (a patient without one keeps a
NULL MRN). ``is_valid`` is 'N' for test, QA and placeholder records, found by
display-name lists and patterns, the sentinel id and bad MRNs. Invalid rows
are kept so reports can see them; loads admit a patient when at least one of
its rows is valid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import patient_name, sql_ts, ts_literal
from martforge.functions.text import equals_any, is_blank, like_any
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.tables import Sources


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_lower_list(values) -> str:
    return _sql_list(sorted({v.rstrip(" ").lower() for v in values}))


def invalid_reasons(rules: MartRules) -> list[tuple[str, Column]]:
    """(reason, condition) pairs over ``pat_id``, ``pat_name`` and ``mrn``.

    Conditions follow three-valued logic: a NULL MRN fires no MRN test."""
    return [
        ("name_list", equals_any("pat_name", rules.test_name_list)),
        ("name_pattern", like_any("pat_name", rules.test_name_patterns)),
        ("sentinel_id", F.col("pat_id") == F.lit(rules.sentinel_patient_id)),
        ("mrn_list", equals_any("mrn", rules.sentinel_mrns)),
        ("mrn_letter", F.col("mrn").rlike("[A-Za-z]")),
        ("mrn_blank", is_blank("mrn")),
    ]


def patient_rows(patient: DataFrame, ident: DataFrame) -> DataFrame:
    """Patient x MRN rows with the display name (NULL pat_id written as 0).

    Written as an inner join plus the patients without any MRN row, rather
    than a left join: adaptive execution can split a skewed key on either
    side of an inner join, so a patient with a huge number of MRN rows (or
    copies of one) is spread over several tasks."""
    people = patient.select("pat_id", "last_name", "first_name", "middle_name")
    mrns = ident.select("pat_id", "mrn")
    with_mrn = mrns.join(people, "pat_id", "inner")
    without = (people.join(mrns.select("pat_id").distinct(), "pat_id", "left_anti")
               .withColumn("mrn", F.lit(None).cast("string")))
    return with_mrn.unionByName(without).select(
        F.coalesce(F.col("pat_id"), F.lit(0).cast("long")).alias("pat_id"),
        F.col("mrn"),
        patient_name("last_name", "first_name", "middle_name").alias("pat_name"),
    )


def build_patients(patient: DataFrame, ident: DataFrame, rules: MartRules = DEFAULT_RULES,
                   run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The patients mart (full refresh)."""
    invalid = None
    for _, cond in invalid_reasons(rules):
        invalid = cond if invalid is None else (invalid | cond)
    return patient_rows(patient, ident).select(
        "pat_id", "mrn", "pat_name",
        F.when(invalid, F.lit("N")).otherwise(F.lit("Y")).alias("is_valid"),
        ts_literal(run_ts).alias("run_date"),
    )


def flag_reasons(patients: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """One row per invalid patients-mart row and each rule that fires."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in invalid_reasons(rules)])
    return (
        patients.where(F.col("is_valid") == "N")
        .select("pat_id", "mrn", "pat_name", F.explode(F.array_compact(reasons)).alias("reason"))
    )


def patient_admission(patients: DataFrame) -> DataFrame:
    """Per patient id: admitted when any of its rows is valid, with row counts."""
    valid = F.col("is_valid") == "Y"
    return patients.groupBy("pat_id").agg(
        F.max(valid).alias("admitted"),
        F.count(F.lit(1)).alias("mrn_rows"),
        F.count_if(valid).alias("valid_rows"),
    )


def admitted_patient_ids(patients: DataFrame) -> DataFrame:
    """Distinct ids of patients with at least one valid row (a semi-join side)."""
    return patients.where(F.col("is_valid") == "Y").select("pat_id").distinct()


# ---------------------------------------------------------------- queries

def patients_mart_refresh(spark: SparkSession, source_dir: str,
                          run_ts: dt.datetime = DEFAULT_RUN_TS,
                          rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Rebuild the patients mart from ``patient`` and ``ident``."""
    src = Sources(spark, source_dir)
    return build_patients(src.patient, src.ident, rules, run_ts)


def test_patient_reasons(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Why each flagged patient-MRN row is a test, QA or placeholder record."""
    return flag_reasons(patients_mart_refresh(spark, source_dir, rules=rules), rules)


def valid_patients(spark: SparkSession, source_dir: str,
                   rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Patient ids the visit and charge loads admit, with their row counts."""
    return patient_admission(patients_mart_refresh(spark, source_dir, rules=rules))


# ---------------------------------------------------------------- reference SQL

def _patients_sql(rules: MartRules, run_ts: dt.datetime) -> str:
    name = (
        "coalesce(rtrim(p.last_name, ' '), '') || ', ' || coalesce(rtrim(p.first_name, ' '), '')"
        " || CASE WHEN rtrim(p.middle_name, ' ') <> '' THEN ' ' || substr(p.middle_name, 1, 1) || '.'"
        " ELSE '' END"
    )
    patterns = " OR ".join(f"rtrim(pat_name, ' ') ILIKE '{p}'" for p in rules.test_name_patterns)
    return f"""
SELECT pat_id, mrn, pat_name,
       CASE WHEN lower(rtrim(pat_name, ' ')) IN ({_sql_lower_list(rules.test_name_list)})
              OR {patterns}
              OR pat_id = {rules.sentinel_patient_id}
              OR lower(rtrim(mrn, ' ')) IN ({_sql_lower_list(rules.sentinel_mrns)})
              OR regexp_matches(mrn, '[A-Za-z]')
              OR rtrim(mrn, ' ') = ''
            THEN 'N' ELSE 'Y' END AS is_valid,
       {sql_ts(run_ts)} AS run_date
FROM (SELECT coalesce(p.pat_id, 0) AS pat_id, i.mrn, {name} AS pat_name
      FROM patient p LEFT JOIN ident i ON i.pat_id = p.pat_id) t
"""


PATIENTS_MART_SQL = _patients_sql(DEFAULT_RULES, DEFAULT_RUN_TS)

VALID_PATIENTS_SQL = f"""
SELECT pat_id, bool_or(is_valid = 'Y') AS admitted, count(*) AS mrn_rows,
       count(*) FILTER (WHERE is_valid = 'Y') AS valid_rows
FROM ({PATIENTS_MART_SQL}) m GROUP BY pat_id
"""

TEST_PATIENT_REASONS_SQL = f"""
WITH m AS ({PATIENTS_MART_SQL}), f AS (SELECT * FROM m WHERE is_valid = 'N')
SELECT pat_id, mrn, pat_name, 'name_list' AS reason FROM f
 WHERE lower(rtrim(pat_name, ' ')) IN ({_sql_lower_list(DEFAULT_RULES.test_name_list)})
UNION ALL SELECT pat_id, mrn, pat_name, 'name_pattern' FROM f
 WHERE {" OR ".join(f"rtrim(pat_name, ' ') ILIKE '{p}'" for p in DEFAULT_RULES.test_name_patterns)}
UNION ALL SELECT pat_id, mrn, pat_name, 'sentinel_id' FROM f WHERE pat_id = {DEFAULT_RULES.sentinel_patient_id}
UNION ALL SELECT pat_id, mrn, pat_name, 'mrn_list' FROM f
 WHERE lower(rtrim(mrn, ' ')) IN ({_sql_lower_list(DEFAULT_RULES.sentinel_mrns)})
UNION ALL SELECT pat_id, mrn, pat_name, 'mrn_letter' FROM f WHERE regexp_matches(mrn, '[A-Za-z]')
UNION ALL SELECT pat_id, mrn, pat_name, 'mrn_blank' FROM f WHERE rtrim(mrn, ' ') = ''
"""
