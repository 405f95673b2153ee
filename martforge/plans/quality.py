"""Data-quality jobs that run before and beside the marts: source intake
profile, identity problems, dangling references and activity recorded
against test patients."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import equals_any, has_text, match_key
from martforge.operators.graph import bipartite_components
from martforge.operators.relational import unpivot_slots
from martforge.plans.patients import PATIENTS_MART_SQL, VALID_PATIENTS_SQL, build_patients, patient_admission
from martforge.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from martforge.functions.clinical import sql_ts, ts_literal
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.tables import Sources, read_source


def intake_profile(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows, NULL-key rows, repeated keys and repeated rows of one table.

    Only keys are shuffled at first. Rows can repeat only where their keys do, so
    whole rows are compared for repeated keys alone (NULLs equal)."""
    by_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    zero = F.lit(0).cast("long")
    figures = by_key.agg(
        F.coalesce(F.sum("_n"), zero).alias("rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), zero).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(keyed, F.col("_n") - 1)), zero).alias("dup_key_rows"),
        zero.alias("repeated_rows"))
    repeated = by_key.where("_n > 1").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    copies = (df.join(repeated, same, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.col("_n") - 1), zero).alias("repeated_rows")))
    return (figures.unionByName(copies, allowMissingColumns=True)
            .agg(*[F.sum(c).alias(c) for c in ("rows", "null_key_rows", "dup_key_rows", "repeated_rows")])
            .select(F.lit(name).alias("table_name"), "*"))


def duplicate_mrns(ident: DataFrame) -> DataFrame:
    pairs = (ident.where(has_text("mrn")).select("pat_id", match_key("mrn").alias("mrn")).distinct())
    shared = (pairs.groupBy("mrn").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
              .select(F.lit("shared_mrn").alias("kind"), F.lit(None).cast("long").alias("pat_id"), "mrn", "n"))
    multi = (pairs.groupBy("pat_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
             .select(F.lit("multi_mrn").alias("kind"), "pat_id", F.lit(None).cast("string").alias("mrn"), "n"))
    return shared.unionByName(multi)


def _orphan_counts(refs: DataFrame, target_keys: DataFrame) -> DataFrame:
    """refs: (name, value) with non-NULL values; target_keys: (value).

    References are counted per distinct value before the join, so a value
    used by a large share of rows is one row in the join."""
    known = target_keys.select(F.col("value").alias("_known")).distinct()
    counted = refs.groupBy("name", "value").agg(F.count(F.lit(1)).alias("_n"))
    flagged = counted.join(known, F.col("value") == F.col("_known"), "left")
    orphan = F.col("_known").isNull()
    return flagged.groupBy("name").agg(
        F.sum("_n").alias("refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0).cast("long")).alias("orphans"),
        F.count_if(orphan).alias("distinct_orphans"))


REFERENCE_NAMES = (
    "charge.prs_id", "charge.sch_id", "charge.tpg_id1", "charge.tpg_id2", "charge.tpg_id3",
    "charge.tpg_id4", "pharm_adm.adm_code", "pharm_adm.orc_set_id", "obs_req.orc_set_id",
    "schedule.pat_id", "charge.pat_id",
)


def orphan_references(src: Sources) -> DataFrame:
    def ref(df, col, name, extra=None):
        cond = F.col(col).isNotNull() if extra is None else (F.col(col).isNotNull() & extra)
        return df.where(cond).select(F.lit(name).alias("name"), F.col(col).cast("long").alias("value"))

    charge = src.charge
    slots = (unpivot_slots(charge, [], ["tpg_id1", "tpg_id2", "tpg_id3", "tpg_id4"], "value")
             .where(F.col("value").isNotNull())
             .select(F.concat(F.lit("charge.tpg_id"), F.col("slot").cast("string")).alias("name"), "value"))
    parts = [
        _orphan_counts(ref(charge, "prs_id", "charge.prs_id"), src.cpt.select(F.col("prs_id").alias("value"))),
        _orphan_counts(ref(charge, "sch_id", "charge.sch_id"), src.schedule.select(F.col("sch_id").alias("value"))),
        _orphan_counts(slots, src.topog.select(F.col("tpg_id").alias("value"))),
        _orphan_counts(ref(src.pharm_adm, "adm_code", "pharm_adm.adm_code", F.col("adm_code") != 0),
                       src.drug.select(F.col("drg_id").alias("value"))),
        _orphan_counts(ref(src.pharm_adm, "orc_set_id", "pharm_adm.orc_set_id")
                       .unionByName(ref(src.obs_req, "orc_set_id", "obs_req.orc_set_id")),
                       src.clinical_orders.select(F.col("orc_set_id").alias("value"))),
        _orphan_counts(ref(src.schedule, "pat_id", "schedule.pat_id")
                       .unionByName(ref(charge, "pat_id", "charge.pat_id")),
                       src.patient.select(F.col("pat_id").alias("value"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # every reference gets a row, with zeros when it has no values at all
    names = charge.sparkSession.createDataFrame([(n,) for n in REFERENCE_NAMES], "name string")
    return (names.join(out, "name", "left")
            .select("name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                              for c in ("refs", "orphans", "distinct_orphans")]))


def invalid_activity(patients: DataFrame, schedule: DataFrame, charge: DataFrame,
                     pharm_adm: DataFrame) -> DataFrame:
    excluded = (patient_admission(patients).where(~F.col("admitted")).select("pat_id")
                .join(patients.groupBy("pat_id").agg(F.max("pat_name").alias("pat_name")), "pat_id"))
    appts = schedule.where(F.col("pat_id").isNotNull()).groupBy("pat_id").agg(F.count(F.lit(1)).alias("appointments"))
    charged = charge.groupBy("pat_id").agg(F.count(F.lit(1)).alias("charges"))
    given = pharm_adm.where(F.col("pat_id").isNotNull()).groupBy("pat_id").agg(F.count(F.lit(1)).alias("administrations"))
    counts = ["appointments", "charges", "administrations"]
    return (excluded.join(appts, "pat_id", "left").join(charged, "pat_id", "left").join(given, "pat_id", "left")
            .select("pat_id", "pat_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])
            .where((F.col("appointments") + F.col("charges") + F.col("administrations")) > 0))


def mrn_format(rules: MartRules = DEFAULT_RULES):
    """Shape class of an MRN; the first class that applies wins."""
    mrn = F.col("mrn")
    return (F.when(mrn.isNull(), F.lit("null"))
            .when(F.rtrim(mrn) == "", F.lit("blank"))
            .when(equals_any(mrn, rules.sentinel_mrns), F.lit("sentinel"))
            .when(mrn.rlike("[A-Za-z]"), F.lit("letters"))
            .when(mrn.rlike("^[0-9]+ +$"), F.lit("trailing_blank"))
            .when(mrn.rlike("^[0-9]+$"), F.lit("digits"))
            .otherwise(F.lit("other")))


def mrn_formats(ident: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    return (ident.groupBy(mrn_format(rules).alias("format"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pat_id").alias("patients"),
                 F.min(F.length(F.rtrim("mrn"))).alias("min_length"),
                 F.max(F.length(F.rtrim("mrn"))).alias("max_length")))


# (table, timestamp column) pairs checked for dates after the run.
DATED_COLUMNS = (
    ("schedule", "appt_ts"), ("charge", "proc_ts"), ("charge", "create_ts"),
    ("pharm_adm", "adm_ts"), ("obs_req", "obs_ts"), ("clinical_orders", "create_ts"),
)


def future_dated(src: Sources, run_ts) -> DataFrame:
    """Per dated column: non-NULL rows, rows dated after the run, and the
    latest value. One future-dated administration moves the drugs watermark
    past every real row, so these rows are worth fixing at the source."""
    cutoff = ts_literal(run_ts)
    out = None
    for table, column in DATED_COLUMNS:
        c = F.col(column)
        part = src[table].agg(
            F.count(c).alias("rows"), F.count_if(c > cutoff).alias("future_rows"), F.max(c).alias("latest")
        ).select(F.lit(f"{table}.{column}").alias("name"), "rows", "future_rows", "latest")
        out = part if out is None else out.unionByName(part)
    return out


def linked_patient_groups(ident: DataFrame) -> DataFrame:
    edges = ident.where(has_text("mrn")).select("pat_id", match_key("mrn").alias("mrn"))
    comp = bipartite_components(edges, "pat_id", "mrn")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select("pat_id", F.col("component").alias("group_id"), "group_size"))


# ---------------------------------------------------------------- queries

def source_intake_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema check and row profile of every source table; a schema mismatch
    raises before anything runs."""
    out = None
    for name in SOURCE_SCHEMAS:
        part = intake_profile(name, read_source(spark, source_dir, name), SOURCE_KEYS[name])
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_mrn_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRNs shared by patients and patients holding several MRNs."""
    return duplicate_mrns(Sources(spark, source_dir).ident)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that point at nothing."""
    return orphan_references(Sources(spark, source_dir))


def invalid_patient_activity(spark: SparkSession, source_dir: str,
                             rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Activity recorded against excluded (test, QA, placeholder) patients."""
    src = Sources(spark, source_dir)
    patients = build_patients(src.patient, src.ident, rules)
    return invalid_activity(patients, src.schedule, src.charge, src.pharm_adm)


def mrn_format_audit(spark: SparkSession, source_dir: str,
                     rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """MRN rows, patients and lengths per shape class (null, blank, sentinel,
    letters, trailing blank, digits, other)."""
    return mrn_formats(Sources(spark, source_dir).ident, rules)


def future_dated_records(spark: SparkSession, source_dir: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Appointments, charges, administrations, requests and orders dated after
    the run timestamp."""
    return future_dated(Sources(spark, source_dir), run_ts)


def mrn_linked_patient_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients transitively linked by shared MRNs."""
    return linked_patient_groups(Sources(spark, source_dir).ident)


# ---------------------------------------------------------------- reference SQL

def _intake_sql(name: str) -> str:
    keys = SOURCE_KEYS[name]
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    all_set = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM {name} WHERE {any_null}) AS null_key_rows, "
            f"(SELECT count(*) FROM {name} WHERE {all_set}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name} WHERE {all_set})) AS dup_key_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows")


SOURCE_INTAKE_CHECK_SQL = "\nUNION ALL\n".join(_intake_sql(n) for n in SOURCE_SCHEMAS)

DUPLICATE_MRN_REPORT_SQL = """
WITH p AS (SELECT DISTINCT pat_id, lower(rtrim(mrn, ' ')) AS mrn FROM ident WHERE rtrim(mrn, ' ') <> '')
SELECT 'shared_mrn' AS kind, CAST(NULL AS BIGINT) AS pat_id, mrn, count(*) AS n FROM p GROUP BY mrn HAVING count(*) >= 2
UNION ALL
SELECT 'multi_mrn', pat_id, CAST(NULL AS VARCHAR), count(*) FROM p GROUP BY pat_id HAVING count(*) >= 2
"""


def _orphan_sql(name, src, col, target, tcol, extra=""):
    cond = f"{col} IS NOT NULL{extra}"
    return (f"SELECT '{name}' AS name, count(*) AS refs, "
            f"count(*) FILTER (WHERE {col} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)) AS orphans, "
            f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)) AS distinct_orphans "
            f"FROM {src} WHERE {cond}")


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join([
    _orphan_sql("charge.prs_id", "charge", "prs_id", "cpt", "prs_id"),
    _orphan_sql("charge.sch_id", "charge", "sch_id", "schedule", "sch_id"),
    _orphan_sql("charge.tpg_id1", "charge", "tpg_id1", "topog", "tpg_id"),
    _orphan_sql("charge.tpg_id2", "charge", "tpg_id2", "topog", "tpg_id"),
    _orphan_sql("charge.tpg_id3", "charge", "tpg_id3", "topog", "tpg_id"),
    _orphan_sql("charge.tpg_id4", "charge", "tpg_id4", "topog", "tpg_id"),
    _orphan_sql("pharm_adm.adm_code", "pharm_adm", "adm_code", "drug", "drg_id", " AND adm_code <> 0"),
    _orphan_sql("pharm_adm.orc_set_id", "pharm_adm", "orc_set_id", "clinical_orders", "orc_set_id"),
    _orphan_sql("obs_req.orc_set_id", "obs_req", "orc_set_id", "clinical_orders", "orc_set_id"),
    _orphan_sql("schedule.pat_id", "schedule", "pat_id", "patient", "pat_id"),
    _orphan_sql("charge.pat_id", "charge", "pat_id", "patient", "pat_id"),
])

INVALID_PATIENT_ACTIVITY_SQL = f"""
WITH v AS ({VALID_PATIENTS_SQL}), m AS ({PATIENTS_MART_SQL}),
x AS (SELECT v.pat_id, (SELECT max(pat_name) FROM m WHERE m.pat_id = v.pat_id) AS pat_name,
        (SELECT count(*) FROM schedule s WHERE s.pat_id = v.pat_id) AS appointments,
        (SELECT count(*) FROM charge c WHERE c.pat_id = v.pat_id) AS charges,
        (SELECT count(*) FROM pharm_adm a WHERE a.pat_id = v.pat_id) AS administrations
      FROM v WHERE NOT v.admitted)
SELECT * FROM x WHERE appointments + charges + administrations > 0
"""

MRN_LINKED_PATIENT_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT pat_id, lower(rtrim(mrn, ' ')) AS mrn FROM ident WHERE rtrim(mrn, ' ') <> ''),
pp AS (SELECT DISTINCT a.pat_id AS src, b.pat_id AS dst FROM e a JOIN e b ON a.mrn = b.mrn),
reach(src, dst) AS (SELECT src, dst FROM pp UNION SELECT r.src, p.dst FROM reach r JOIN pp p ON p.src = r.dst),
g AS (SELECT src AS pat_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src)
SELECT pat_id, group_id, group_size FROM g WHERE group_size >= 2
"""

MRN_FORMAT_AUDIT_SQL = f"""
SELECT CASE WHEN mrn IS NULL THEN 'null' WHEN rtrim(mrn, ' ') = '' THEN 'blank'
  WHEN lower(rtrim(mrn, ' ')) IN ({", ".join("'" + m.lower() + "'" for m in DEFAULT_RULES.sentinel_mrns)}) THEN 'sentinel'
  WHEN regexp_matches(mrn, '[A-Za-z]') THEN 'letters'
  WHEN regexp_matches(mrn, '^[0-9]+ +$') THEN 'trailing_blank'
  WHEN regexp_matches(mrn, '^[0-9]+$') THEN 'digits' ELSE 'other' END AS format,
  count(*) AS rows, count(DISTINCT pat_id) AS patients,
  min(length(rtrim(mrn, ' '))) AS min_length, max(length(rtrim(mrn, ' '))) AS max_length
FROM ident GROUP BY 1
"""

FUTURE_DATED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS name, count({c}) AS rows, count(*) FILTER (WHERE {c} > {sql_ts(DEFAULT_RUN_TS)}) AS future_rows, "
    f"max({c}) AS latest FROM {t}" for t, c in DATED_COLUMNS)
