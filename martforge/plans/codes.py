"""Codes mart: classify every local procedure code and cross-walk it to the
billing warehouse.

Five usage classes may overlap:

* administrative: admin activities, retired and invalid codes (removed before
  the billing, supply and scheduling tests, but not before ordering);
* billing: the first five characters of ``cpt_code`` are a warehouse CPT code;
* drug / supply: ``hsp_code`` is a warehouse HCPCS code, or carries the
  drug-waste modifier;
* scheduling: ``hsp_code`` is used as an appointment activity, or the code has
  a scheduling category;
* ordering: used by a current observation request under an observation order
  since the history floor.

The warehouse dimension and the code dictionary are fixed-size dictionaries;
the fact tables (appointments, requests, orders) are reduced to distinct keys
before they meet the dictionary, so the large inputs are only scanned and
partially aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import sql_ts, ts_literal
from martforge.functions.text import equals_any, is_blank, match_key, sql_string, starts_with_ci
from martforge.operators.relational import membership_flags, prefix_key
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.tables import Sources
from martforge.sources.warehouse import read_external_dimension, read_snapshot, write_snapshot
from martforge.session import shared_dir

CPT_COLUMNS = ["prs_id", "cpt_code", "hsp_code", "drg_id", "description"]


# ---------------------------------------------------------------- classifiers

def administrative_condition(rules: MartRules = DEFAULT_RULES) -> Column:
    cpt_code, hsp_code = "cpt_code", "hsp_code"
    return (
        equals_any(hsp_code, rules.admin_hsp_codes)
        | (is_blank(cpt_code) & starts_with_ci(hsp_code, rules.admin_hsp_prefix_when_blank))
        | (match_key(cpt_code) == F.lit(rules.retired_cpt_code.lower()))
        | starts_with_ci(cpt_code, rules.invalid_cpt_prefix)
        | equals_any(cpt_code, rules.admin_cpt_categories)
    )


def administrative_codes(cpt: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    return cpt.where(administrative_condition(rules)).select(*CPT_COLUMNS)


def non_administrative_codes(cpt: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    return cpt.where(~F.coalesce(administrative_condition(rules), F.lit(False))).select(*CPT_COLUMNS)


def billing_codes(non_admin: DataFrame, proc_dim: DataFrame,
                  rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Codes whose first five characters are a warehouse CPT code."""
    n = rules.warehouse_code_length
    cpt_dim = proc_dim.where(F.col("proc_cd").rlike("^[0-9]")).select(
        "proc_key", "proc_cd", match_key("proc_cd").alias("_wkey"))
    return (
        non_admin.select("prs_id", "cpt_code", prefix_key("cpt_code", n).alias("_lkey"))
        .join(cpt_dim, F.col("_lkey") == F.col("_wkey"), "inner")
        .select("prs_id", "cpt_code", "proc_key", "proc_cd")
    )


def supply_codes(non_admin: DataFrame, proc_dim: DataFrame,
                 rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """HCPCS supply and drug codes, with the matching warehouse key if any."""
    n = rules.warehouse_code_length
    first = F.substring(match_key("proc_cd"), 1, 1)
    hcpcs_dim = proc_dim.where(
        first.isin([c.lower() for c in rules.hcpcs_first_letters])
        & (match_key("proc_cd") != F.lit(rules.warehouse_placeholder_code))
    ).select("proc_key", match_key("proc_cd").alias("_wkey"))
    waste = F.endswith(match_key("hsp_code"), F.lit(rules.waste_modifier.lower()))
    return (
        non_admin.select("prs_id", "hsp_code", prefix_key("hsp_code", n).alias("_lkey"))
        .join(hcpcs_dim, F.col("_lkey") == F.col("_wkey"), "left")
        .where(F.col("proc_key").isNotNull() | F.coalesce(waste, F.lit(False)))
        .select("prs_id", "hsp_code", "proc_key")
    )


def scheduling_codes(non_admin: DataFrame, schedule: DataFrame,
                     rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Codes used as an appointment activity, or with a scheduling category."""
    used = (schedule.select(match_key("activity").alias("_akey"))
            .where(F.col("_akey").isNotNull()).distinct()
            .withColumn("_used", F.lit(True)))
    return (
        non_admin.select("prs_id", "hsp_code", "cpt_code")
        .join(used, match_key("hsp_code") == F.col("_akey"), "left")
        .where(F.col("_used").isNotNull()
               | F.coalesce(equals_any("cpt_code", rules.scheduling_categories), F.lit(False)))
        .select("prs_id", "hsp_code")
    )


def ordering_code_ids(obs_req: DataFrame, clinical_orders: DataFrame,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Distinct prs_id of current requests since the floor under observation orders."""
    observation_orders = (clinical_orders
                          .where(F.col("order_type") == rules.observation_order_type)
                          .select("orc_set_id").distinct())
    return (
        obs_req.where((F.col("version") == 0) & (F.col("obs_ts") >= ts_literal(rules.history_floor)))
        .select("orc_set_id", "prs_id")
        .join(observation_orders, "orc_set_id", "left_semi")
        .select("prs_id").distinct()
    )


def ordering_codes(cpt: DataFrame, obs_req: DataFrame, clinical_orders: DataFrame,
                   proc_dim: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Ordering codes (administrative ones included) with any matching warehouse key."""
    n = rules.warehouse_code_length
    dim = proc_dim.where(F.rtrim("proc_cd") != "").select("proc_key", match_key("proc_cd").alias("_wkey"))
    return (
        cpt.select("prs_id", prefix_key("cpt_code", n).alias("_lkey"))
        .join(ordering_code_ids(obs_req, clinical_orders, rules), "prs_id", "left_semi")
        .join(dim, F.col("_lkey") == F.col("_wkey"), "left")
        .select("prs_id", "proc_key")
    )


def code_crosswalk(billing: DataFrame, supply: DataFrame, ordering: DataFrame,
                   proc_dim: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (prs_id, proc_key) pairs with warehouse attributes."""
    pairs = (billing.select("prs_id", "proc_key")
             .unionByName(supply.select("prs_id", "proc_key"))
             .unionByName(ordering.select("prs_id", "proc_key"))
             .where(F.col("proc_key").isNotNull())
             .distinct())
    attrs = ["proc_cd", "proc_name", "proc_cat", "proc_group_cat"]
    placeholder = f"coalesce(lower(rtrim(proc_cd)) = {sql_string(rules.warehouse_placeholder_code)}, false)"
    dim = proc_dim.selectExpr(
        "proc_key", *[f"CASE WHEN {placeholder} THEN NULL ELSE `{a}` END AS `{a}`" for a in attrs])
    return pairs.join(dim, "proc_key", "inner").select("prs_id", "proc_key", *attrs)


class CodeClasses:
    """The five classifications of one code dictionary, built lazily once."""

    def __init__(self, cpt, proc_dim, schedule, obs_req, clinical_orders,
                 rules: MartRules = DEFAULT_RULES):
        self.cpt, self.proc_dim, self.rules = cpt, proc_dim, rules
        self.non_admin = non_administrative_codes(cpt, rules)
        self.administrative = administrative_codes(cpt, rules)
        self.billing = billing_codes(self.non_admin, proc_dim, rules)
        self.supply = supply_codes(self.non_admin, proc_dim, rules)
        self.scheduling = scheduling_codes(self.non_admin, schedule, rules)
        self.ordering = ordering_codes(cpt, obs_req, clinical_orders, proc_dim, rules)
        self.crosswalk = code_crosswalk(self.billing, self.supply, self.ordering, proc_dim, rules)


def build_codes(classes: CodeClasses, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The codes mart (full refresh): one row per code and crosswalk key."""
    rules = classes.rules
    flagged = membership_flags(
        classes.cpt.select(*CPT_COLUMNS),
        "prs_id",
        {
            "is_administrative": classes.administrative.select("prs_id"),
            "is_billing": classes.billing.select("prs_id"),
            "is_drug": classes.supply.select("prs_id"),
            "is_scheduling": classes.scheduling.select("prs_id"),
            "is_ordering": classes.ordering.select("prs_id"),
        },
    )
    fill = sql_string(rules.blank_fill)
    return (
        flagged.join(classes.crosswalk, "prs_id", "left")
        .selectExpr(
            "prs_id", "cpt_code", "hsp_code", "coalesce(drg_id, CAST(0 AS BIGINT)) AS drg_id",
            "description AS cpt_desc",
            "is_administrative", "is_billing", "is_drug", "is_scheduling", "is_ordering",
            *[f"coalesce({a}, {fill}) AS {a}" for a in ("proc_cd", "proc_name", "proc_cat", "proc_group_cat")],
            "coalesce(proc_key, CAST(0 AS BIGINT)) AS proc_key",
            f"CASE WHEN is_scheduling = 'Y' AND hsp_code IS NOT NULL THEN hsp_code ELSE {fill} END AS sch_activity",
            f"TIMESTAMP_NTZ '{run_ts.strftime('%Y-%m-%d %H:%M:%S.%f')}' AS run_date",
        )
    )


def flag_profile(codes: DataFrame) -> DataFrame:
    flags = ["is_administrative", "is_billing", "is_drug", "is_scheduling", "is_ordering"]
    return (codes.select("prs_id", *flags).distinct()
            .groupBy(*flags).agg(F.count(F.lit(1)).alias("codes")))


def match_gaps(non_admin: DataFrame, billing: DataFrame, charge: DataFrame) -> DataFrame:
    """Billing-looking codes without a warehouse match, with their charge use."""
    use = charge.groupBy("prs_id").agg(F.count(F.lit(1)).alias("charges"),
                                       F.max("proc_ts").alias("last_proc_ts"))
    return (
        non_admin.where(F.col("cpt_code").rlike("^[0-9]{5}"))
        .join(billing.select("prs_id"), "prs_id", "left_anti")
        .join(use, "prs_id", "left")
        .select("prs_id", "cpt_code",
                F.coalesce("charges", F.lit(0).cast("long")).alias("charges"),
                "last_proc_ts")
    )


def usage_summary(cpt: DataFrame, charge: DataFrame, schedule: DataFrame,
                  obs_req: DataFrame, pharm_adm: DataFrame) -> DataFrame:
    """How often each code is charged, scheduled, requested and administered.

    Each fact table is aggregated to one row per key before it meets the
    dictionary, so only partial aggregates cross the network."""
    charged = charge.groupBy("prs_id").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct("pat_id").alias("charge_patients"))
    scheduled = (schedule.where(F.col("activity").isNotNull())
                 .groupBy(match_key("activity").alias("_key"))
                 .agg(F.count(F.lit(1)).alias("appointments")))
    requested = (obs_req.where(F.col("version") == 0).groupBy("prs_id")
                 .agg(F.count(F.lit(1)).alias("requests")))
    administered = pharm_adm.groupBy("prs_id").agg(F.count(F.lit(1)).alias("administrations"))
    counts = ["charges", "charge_patients", "appointments", "requests", "administrations"]
    joined = (
        cpt.select("prs_id", match_key("hsp_code").alias("_key"))
        .join(charged, "prs_id", "left")
        .join(scheduled, "_key", "left")
        .join(requested, "prs_id", "left")
        .join(administered, "prs_id", "left")
    )
    return joined.select("prs_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


# ---------------------------------------------------------------- queries

def _classes(spark: SparkSession, source_dir: str, rules: MartRules) -> CodeClasses:
    src = Sources(spark, source_dir)
    return CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders, rules)


def administrative_codes_query(spark: SparkSession, source_dir: str,
                               rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Local codes that are administrative, retired or invalid."""
    return administrative_codes(Sources(spark, source_dir).cpt, rules)


def billing_codes_query(spark: SparkSession, source_dir: str,
                        rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Non-administrative codes matched to warehouse CPT codes."""
    src = Sources(spark, source_dir)
    return billing_codes(non_administrative_codes(src.cpt, rules), src.proc_dim, rules)


def supply_codes_query(spark: SparkSession, source_dir: str,
                       rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """HCPCS supply and drug codes with their warehouse key."""
    src = Sources(spark, source_dir)
    return supply_codes(non_administrative_codes(src.cpt, rules), src.proc_dim, rules)


def scheduling_codes_query(spark: SparkSession, source_dir: str,
                           rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Codes used as scheduling activities."""
    src = Sources(spark, source_dir)
    return scheduling_codes(non_administrative_codes(src.cpt, rules), src.schedule, rules)


def ordering_codes_query(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Codes used by current observation requests since the floor."""
    src = Sources(spark, source_dir)
    return ordering_codes(src.cpt, src.obs_req, src.clinical_orders, src.proc_dim, rules)


def code_crosswalk_query(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """The local-code to warehouse-key crosswalk."""
    return _classes(spark, source_dir, rules).crosswalk


def codes_mart_refresh(spark: SparkSession, source_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS,
                       rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Rebuild the codes mart."""
    return build_codes(_classes(spark, source_dir, rules), run_ts)


def code_flag_profile(spark: SparkSession, source_dir: str,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Number of codes per combination of the five usage flags."""
    return flag_profile(codes_mart_refresh(spark, source_dir, rules=rules))


def warehouse_match_gaps(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Billing-looking codes that the warehouse does not know."""
    src = Sources(spark, source_dir)
    non_admin = non_administrative_codes(src.cpt, rules)
    return match_gaps(non_admin, billing_codes(non_admin, src.proc_dim, rules), src.charge)


def code_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: charges, charged patients, appointments, requests, administrations."""
    src = Sources(spark, source_dir)
    return usage_summary(src.cpt, src.charge, src.schedule, src.obs_req, src.pharm_adm)


def warehouse_dimension_snapshot(spark: SparkSession, source_dir: str,
                                 run_ts: dt.datetime = DEFAULT_RUN_TS,
                                 snapshot_dir: str | None = None) -> DataFrame:
    """Copy the warehouse procedure dimension into a local snapshot.

    The dimension is read through the external-dimension reader (Parquet
    here; JDBC options in production), stamped, and put in the place of the
    previous snapshot, which lies in the shared folder unless ``snapshot_dir``
    names another. The written snapshot is returned."""
    dim = read_external_dimension(spark, "proc_dim", "parquet",
                                  path=f"{source_dir.rstrip('/')}/proc_dim.parquet")
    root = snapshot_dir or snapshot_root(spark)
    write_snapshot(dim.withColumn("snapshot_ts", ts_literal(run_ts)), "proc_dim", root)
    return read_snapshot(spark, "proc_dim", root)


def snapshot_root(spark: SparkSession) -> str:
    """Where snapshots of warehouse dimensions lie unless a job is told otherwise."""
    return f"{shared_dir(spark)}/martforge-warehouse"


# ---------------------------------------------------------------- reference SQL

def _lower_list(values) -> str:
    return ", ".join("'" + v.rstrip(" ").lower() + "'" for v in values)


_R = DEFAULT_RULES
_N = _R.warehouse_code_length
_ADMIN_COND = f"""(lower(rtrim(hsp_code, ' ')) IN ({_lower_list(_R.admin_hsp_codes)})
  OR (rtrim(cpt_code, ' ') = '' AND starts_with(lower(hsp_code), 'x'))
  OR lower(rtrim(cpt_code, ' ')) = 'x'
  OR starts_with(lower(cpt_code), 'x99')
  OR lower(rtrim(cpt_code, ' ')) IN ({_lower_list(_R.admin_cpt_categories)}))"""

ADMINISTRATIVE_CODES_SQL = f"SELECT prs_id, cpt_code, hsp_code, drg_id, description FROM cpt WHERE {_ADMIN_COND}"

NON_ADMIN_SQL = f"SELECT * FROM cpt WHERE NOT coalesce({_ADMIN_COND}, false)"

BILLING_CODES_SQL = f"""
SELECT c.prs_id, c.cpt_code, d.proc_key, d.proc_cd
FROM ({NON_ADMIN_SQL}) c JOIN proc_dim d
  ON lower(rtrim(substr(c.cpt_code, 1, {_N}), ' ')) = lower(rtrim(d.proc_cd, ' '))
 AND regexp_matches(d.proc_cd, '^[0-9]')
"""

SUPPLY_CODES_SQL = f"""
SELECT c.prs_id, c.hsp_code, d.proc_key
FROM ({NON_ADMIN_SQL}) c LEFT JOIN
  (SELECT * FROM proc_dim WHERE substr(lower(rtrim(proc_cd, ' ')), 1, 1) IN ({_lower_list(_R.hcpcs_first_letters)})
     AND lower(rtrim(proc_cd, ' ')) <> '?') d
  ON lower(rtrim(substr(c.hsp_code, 1, {_N}), ' ')) = lower(rtrim(d.proc_cd, ' '))
WHERE d.proc_key IS NOT NULL OR coalesce(ends_with(lower(rtrim(c.hsp_code, ' ')), 'jw'), false)
"""

SCHEDULING_CODES_SQL = f"""
SELECT c.prs_id, c.hsp_code FROM ({NON_ADMIN_SQL}) c
WHERE lower(rtrim(c.hsp_code, ' ')) IN (SELECT lower(rtrim(activity, ' ')) FROM schedule WHERE activity IS NOT NULL)
   OR coalesce(lower(rtrim(c.cpt_code, ' ')) IN ({_lower_list(_R.scheduling_categories)}), false)
"""

ORDERING_CODES_SQL = f"""
SELECT c.prs_id, d.proc_key
FROM cpt c LEFT JOIN (SELECT * FROM proc_dim WHERE rtrim(proc_cd, ' ') <> '') d
  ON lower(rtrim(substr(c.cpt_code, 1, {_N}), ' ')) = lower(rtrim(d.proc_cd, ' '))
WHERE c.prs_id IN (
  SELECT r.prs_id FROM obs_req r
  WHERE r.version = 0 AND r.obs_ts >= {sql_ts(_R.history_floor)}
    AND r.orc_set_id IN (SELECT orc_set_id FROM clinical_orders WHERE order_type = {_R.observation_order_type}))
"""

CODE_CROSSWALK_SQL = f"""
WITH pairs AS (
  SELECT prs_id, proc_key FROM ({BILLING_CODES_SQL}) b
  UNION SELECT prs_id, proc_key FROM ({SUPPLY_CODES_SQL}) s
  UNION SELECT prs_id, proc_key FROM ({ORDERING_CODES_SQL}) o)
SELECT p.prs_id, p.proc_key,
  CASE WHEN coalesce(lower(rtrim(d.proc_cd, ' ')) = '?', false) THEN NULL ELSE d.proc_cd END AS proc_cd,
  CASE WHEN coalesce(lower(rtrim(d.proc_cd, ' ')) = '?', false) THEN NULL ELSE d.proc_name END AS proc_name,
  CASE WHEN coalesce(lower(rtrim(d.proc_cd, ' ')) = '?', false) THEN NULL ELSE d.proc_cat END AS proc_cat,
  CASE WHEN coalesce(lower(rtrim(d.proc_cd, ' ')) = '?', false) THEN NULL ELSE d.proc_group_cat END AS proc_group_cat
FROM pairs p JOIN proc_dim d ON d.proc_key = p.proc_key
WHERE p.proc_key IS NOT NULL
"""


def _codes_sql(run_ts: dt.datetime) -> str:
    flag = "CASE WHEN c.prs_id IN (SELECT prs_id FROM ({q}) x) THEN 'Y' ELSE 'N' END"
    return f"""
SELECT c.prs_id, c.cpt_code, c.hsp_code, coalesce(c.drg_id, 0) AS drg_id, c.description AS cpt_desc,
  {flag.format(q=ADMINISTRATIVE_CODES_SQL)} AS is_administrative,
  {flag.format(q=BILLING_CODES_SQL)} AS is_billing,
  {flag.format(q=SUPPLY_CODES_SQL)} AS is_drug,
  {flag.format(q=SCHEDULING_CODES_SQL)} AS is_scheduling,
  {flag.format(q=ORDERING_CODES_SQL)} AS is_ordering,
  coalesce(w.proc_cd, ' ') AS proc_cd, coalesce(w.proc_name, ' ') AS proc_name,
  coalesce(w.proc_cat, ' ') AS proc_cat, coalesce(w.proc_group_cat, ' ') AS proc_group_cat,
  coalesce(w.proc_key, 0) AS proc_key,
  CASE WHEN c.prs_id IN (SELECT prs_id FROM ({SCHEDULING_CODES_SQL}) x) AND c.hsp_code IS NOT NULL
       THEN c.hsp_code ELSE ' ' END AS sch_activity,
  {sql_ts(run_ts)} AS run_date
FROM cpt c LEFT JOIN ({CODE_CROSSWALK_SQL}) w ON w.prs_id = c.prs_id
"""


CODES_MART_SQL = _codes_sql(DEFAULT_RUN_TS)

CODE_FLAG_PROFILE_SQL = f"""
SELECT is_administrative, is_billing, is_drug, is_scheduling, is_ordering, count(DISTINCT prs_id) AS codes
FROM ({CODES_MART_SQL}) m GROUP BY ALL
"""

WAREHOUSE_MATCH_GAPS_SQL = f"""
SELECT c.prs_id, c.cpt_code, count(g.prs_id) AS charges, max(g.proc_ts) AS last_proc_ts
FROM ({NON_ADMIN_SQL}) c LEFT JOIN charge g ON g.prs_id = c.prs_id
WHERE regexp_matches(c.cpt_code, '^[0-9]{{5}}')
  AND c.prs_id NOT IN (SELECT prs_id FROM ({BILLING_CODES_SQL}) b)
GROUP BY c.prs_id, c.cpt_code
"""

CODE_USAGE_SUMMARY_SQL = """
SELECT c.prs_id,
  (SELECT count(*) FROM charge g WHERE g.prs_id = c.prs_id) AS charges,
  (SELECT count(DISTINCT g.pat_id) FROM charge g WHERE g.prs_id = c.prs_id) AS charge_patients,
  (SELECT count(*) FROM schedule s WHERE lower(rtrim(s.activity, ' ')) = lower(rtrim(c.hsp_code, ' '))) AS appointments,
  (SELECT count(*) FROM obs_req r WHERE r.version = 0 AND r.prs_id = c.prs_id) AS requests,
  (SELECT count(*) FROM pharm_adm a WHERE a.prs_id = c.prs_id) AS administrations
FROM cpt c
"""

WAREHOUSE_DIMENSION_SNAPSHOT_SQL = f"""
SELECT proc_key, proc_cd, proc_name, proc_cat, proc_group_cat, {sql_ts(DEFAULT_RUN_TS)} AS snapshot_ts
FROM proc_dim
"""
