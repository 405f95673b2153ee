"""Drugs mart: administrations given since the history floor, labelled,
mapped to RxNorm and CVX codes, with the same-day encounter key; and the
drug reports.

Two load styles:

* watermark: rows strictly later than the latest start time already in the
  mart (late rows and rows at the watermark are never loaded);
* keyed: rows whose administration set id is new to the mart, which admits
  late and re-statused administrations.

The dictionaries (drug, vocabulary map, codes) are fixed-size; orders and
visits grow with the data and are joined on their keys after being reduced
to the columns and rows the join needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.clinical import day_of, decode_status, month_start, sql_ts, ts_literal
from martforge.operators.relational import best_per_key, dealt, left_join_skipping_nulls, new_rows, role_lookup
from martforge.plans.codes import CODES_MART_SQL
from martforge.plans.visits import VISITS_LOAD_SQL, _visits
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources

ADM_COLUMNS = ["rxa_set_id", "version", "rxo_set_id", "orc_set_id", "pat_id", "adm_ts", "adm_end_ts",
               "adm_code", "adm_amount", "adm_units", "adm_route", "status_enum", "prs_id"]


def resolve_labels(df: DataFrame, labels: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace label-dictionary ids with their labels: ``columns`` maps each
    id column to its label column. ``labels`` is (obs_id, label), a fixed-size
    dictionary of the record system."""
    return role_lookup(df, labels, "obs_id", "label", columns)


def administered(pharm_adm: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Administrations actually given since the floor (any version)."""
    c = F.col
    return pharm_adm.where(
        c("adm_ts").isNotNull() & (c("adm_ts") >= ts_literal(rules.history_floor))
        & c("status_enum").isNotNull() & ~c("status_enum").isin(list(rules.excluded_statuses))
        & c("adm_code").isNotNull() & (c("adm_code") != rules.retired_drug_id)
    ).select(*ADM_COLUMNS)


def with_labels(adm: DataFrame, drug: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add drug dictionary attributes and the label.

    ``descriptions`` is (prs_id, desc), one row per code: the label when no
    drug was recorded (``adm_code = 0``)."""
    d = drug.select(F.col("drg_id").alias("_drg"), F.col("drug_label").alias("_label"),
                    F.col("generic_name").alias("_generic"), F.col("drug_type").alias("drug_type_id"),
                    F.col("med_id"), F.col("drg_id"))
    desc = descriptions.select(F.col("prs_id").alias("_prs"), F.col("desc").alias("_desc"))
    return (
        adm.join(d, F.col("adm_code") == F.col("_drg"), "left")
        .join(desc, F.col("prs_id") == F.col("_prs"), "left")
        .withColumn("drug_label", F.when(F.col("adm_code") != 0, F.col("_label"))
                    .otherwise(F.coalesce(F.col("_desc"), F.lit(" "))))
        .withColumn("drug_generic_name", F.coalesce(F.col("_generic"), F.lit("")))
        .drop("_drg", "_label", "_generic", "_prs", "_desc")
    )


def best_codes(drug_code_map: DataFrame) -> DataFrame:
    """One vocabulary code per (medication, code set): highest best-match flag,
    then highest code text, then highest code type (NULL lowest)."""
    rows = drug_code_map.where(F.col("med_id").isNotNull() | F.col("rm_id").isNotNull())
    return best_per_key(
        rows, ["med_id", "code_set"],
        [F.col("best_match"), F.col("code_value"), F.col("code_type"), F.col("code_description")],
        ["code_value", "code_type", "best_match", "code_description"],
    )


def same_day_keys(visits: DataFrame) -> DataFrame:
    """(pat_id, day, encounter_key): at most one key per patient-day."""
    return (visits.where(F.col("encounter_key").isNotNull())
            .select(F.col("pat_id").alias("_vpat"), F.col("appt_date").alias("_vday"),
                    F.col("encounter_key"))
            .repartition("_vpat", "_vday").distinct())  # one shuffle serves this and the join


def attach_encounter(adm: DataFrame, visits: DataFrame) -> DataFrame:
    keys = same_day_keys(visits)
    return (left_join_skipping_nulls(adm.withColumn("adm_date", day_of("adm_ts")), keys,
                                     [("pat_id", "_vpat"), ("adm_date", "_vday")], "rxa_set_id")
            .drop("_vpat", "_vday"))


def build_drugs(pharm_adm: DataFrame, drug: DataFrame, clinical_orders: DataFrame,
                drug_code_map: DataFrame, codes: DataFrame, visits: DataFrame,
                prior: DataFrame | None, rules: MartRules = DEFAULT_RULES,
                run_ts: dt.datetime = DEFAULT_RUN_TS, keyed: bool = False,
                later: DataFrame | None = None) -> DataFrame:
    """This run's new drugs rows.

    Watermark style: ``adm_ts`` strictly later than the prior mart's maximum
    start (the floor on an empty mart), without rows that ``later`` runs have
    loaded when an old run is repeated. Keyed style: administration set ids
    absent from the prior mart."""
    adm = administered(pharm_adm, rules)
    if keyed:
        adm = new_rows(adm, prior, ["rxa_set_id"])
    else:
        adm = adm.where(F.col("adm_ts") > high_water_mark_column(prior, rules))
        if later is not None:
            adm = new_rows(adm, later.withColumnRenamed("adm_start_ts", "adm_ts"), ["rxa_set_id", "adm_ts"])
    descriptions = codes.select("prs_id", F.col("cpt_desc").alias("desc")).distinct()
    orders = (clinical_orders.where(F.col("version") == 0)
              .select(F.col("orc_set_id").alias("_orc"), "order_type",
                      F.col("ord_provider").alias("ordering_provider_id")))
    vocab = best_codes(drug_code_map)

    def code_set(n: int, prefix: str):
        return vocab.where(F.col("code_set") == n).select(
            F.col("med_id").alias(f"_{prefix}_med"), F.col("code_value").alias(f"{prefix}_code"),
            F.col("code_type").alias(f"{prefix}_type"))

    # Labels and codes join last, so that the shuffles before don't carry them.
    rows = (
        left_join_skipping_nulls(adm, dealt(orders, pharm_adm, "_orc"), [("orc_set_id", "_orc")], "rxa_set_id")
        .transform(lambda df: attach_encounter(df, visits))
        .transform(lambda df: with_labels(df, drug, descriptions))
        .join(code_set(rules.rxnorm_code_set, "rxnorm"), F.col("med_id") == F.col("_rxnorm_med"), "left")
        .join(code_set(rules.cvx_code_set, "cvx"), F.col("med_id") == F.col("_cvx_med"), "left")
    )
    rows = rows.select(
        "pat_id", "adm_date", F.col("adm_ts").alias("adm_start_ts"), "adm_end_ts", "adm_code",
        "drug_label", "drug_generic_name", "drug_type_id", "med_id", "rxnorm_code", "rxnorm_type",
        "cvx_code", "cvx_type", "adm_amount", F.col("adm_units").alias("adm_units_id"),
        F.col("adm_route").alias("adm_route_id"), decode_status("status_enum", rules).alias("adm_status"),
        "order_type", "ordering_provider_id", "drg_id", "prs_id", "encounter_key",
        "rxa_set_id", "rxo_set_id", "orc_set_id", ts_literal(run_ts).alias("run_date"),
    )
    return dealt(rows, pharm_adm, "rxa_set_id").distinct()


def high_water_mark_column(prior: DataFrame | None, rules: MartRules = DEFAULT_RULES):
    """The watermark as a scalar-subquery column: the prior mart's latest start,
    or the history floor."""
    floor = ts_literal(rules.history_floor)
    if prior is None:
        return floor
    return prior.agg(F.coalesce(F.max("adm_start_ts"), floor)).scalar()


def high_water_mark(prior: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    return prior.agg(
        F.coalesce(F.max("adm_start_ts"), ts_literal(rules.history_floor)).alias("watermark"),
        F.count(F.lit(1)).alias("prior_rows"))


def unmatched_audit(drugs: DataFrame) -> DataFrame:
    unmatched = F.col("encounter_key").isNull()
    return drugs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.max(F.when(unmatched, F.col("adm_date"))).alias("last_unmatched_date"),
    ).select("total_rows", "unmatched_rows",
             F.when(F.col("total_rows") == 0, F.lit(0.0))
              .otherwise(F.col("unmatched_rows") / F.col("total_rows")).alias("unmatched_share"),
             "last_unmatched_date")


def status_summary(pharm_adm: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    return (pharm_adm.where(F.col("version") == 0)
            .groupBy(decode_status("status_enum", rules).alias("adm_status"))
            .agg(F.count(F.lit(1)).alias("administrations"), F.count_distinct("pat_id").alias("patients")))


def current_orders(clinical_orders: DataFrame) -> DataFrame:
    history = (clinical_orders.where(F.col("version") > 0).groupBy("orc_set_id")
               .agg(F.count(F.lit(1)).alias("history_versions")))
    return (clinical_orders.where(F.col("version") == 0)
            .select("orc_set_id", "pat_id", "order_type", "ord_provider", "create_ts")
            .join(history, "orc_set_id", "left")
            .withColumn("history_versions", F.coalesce("history_versions", F.lit(0).cast("long"))))


def order_type_changes(clinical_orders: DataFrame) -> DataFrame:
    return (clinical_orders.groupBy("orc_set_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.max(F.when(F.col("version") == 0, F.col("order_type"))).alias("current_type"),
                 F.array_sort(F.collect_set("order_type")).alias("types"))
            .where(F.size("types") >= 2))


def monthly_dose(administered_rows: DataFrame) -> DataFrame:
    return (administered_rows.where((F.col("version") == 0) & F.col("pat_id").isNotNull())
            .groupBy("pat_id", "adm_code", month_start("adm_ts").alias("month"), "adm_units")
            .agg(F.count(F.lit(1)).alias("administrations"), F.sum("adm_amount").alias("total_amount")))


def courses(administered_rows: DataFrame, gap_days: int = 45) -> DataFrame:
    """Treatment courses: a patient's treatment days with no gap of more than
    ``gap_days`` days between them. Rows become days before the window, so
    that a patient has at most one row a day in it."""
    days = (administered_rows.where((F.col("version") == 0) & F.col("pat_id").isNotNull())
            .groupBy("pat_id", day_of("adm_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("adm_code") != 0, F.col("adm_code"))).alias("codes")))
    in_time = Window.partitionBy("pat_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_time)) > gap_days, F.lit(True))
    return (days.withColumn("starts", starts.cast("int"))
            .withColumn("course_no", F.sum("starts").over(in_time).cast("int"))
            .groupBy("pat_id", "course_no")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("treatment_days"),
                 F.sum("n").alias("administrations"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("long").alias("drugs")))


def rxnorm_counts(drugs: DataFrame) -> DataFrame:
    return drugs.groupBy("rxnorm_code").agg(
        F.count(F.lit(1)).alias("administrations"), F.count_distinct("pat_id").alias("patients"),
        F.count_distinct("adm_code").alias("drugs"))


# ---------------------------------------------------------------- queries

def drugs_on_empty(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                   run_ts: dt.datetime = DEFAULT_RUN_TS, keyed: bool = False) -> DataFrame:
    src, _, codes, visits = _visits(spark, source_dir, rules, run_ts)
    return build_drugs(src.pharm_adm, src.drug, src.clinical_orders, src.drug_code_map, codes,
                       visits, None, rules, run_ts, keyed=keyed)


def _drugs(spark: SparkSession, source_dir: str, rules: MartRules, mart_root: str | None) -> DataFrame:
    """The drugs mart: stored, or as a first load builds it."""
    return drugs_on_empty(spark, source_dir, rules) if mart_root is None else MartStore(spark, mart_root).read("drugs")


def administered_drugs(spark: SparkSession, source_dir: str,
                       rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Administrations given since the floor, not void, held, pending or retired."""
    return administered(Sources(spark, source_dir).pharm_adm, rules)


def drug_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label of each administration from the drug dictionary or the code description."""
    src = Sources(spark, source_dir)
    descriptions = src.cpt.select("prs_id", F.col("description").alias("desc"))
    return (with_labels(src.pharm_adm.where(F.col("adm_code").isNotNull()), src.drug, descriptions)
            .select("rxa_set_id", "version", "adm_code", "drug_label", "drug_generic_name"))


def best_drug_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vocabulary code per medication and code set."""
    return best_codes(Sources(spark, source_dir).drug_code_map)


def drug_same_day_encounter(spark: SparkSession, source_dir: str,
                            rules: MartRules = DEFAULT_RULES,
                            mart_root: str | None = None) -> DataFrame:
    """Encounter key of a same-day visit for each administration."""
    src, _, _, visits = _visits(spark, source_dir, rules, mart_root=mart_root)
    return attach_encounter(src.pharm_adm, visits).select(
        "rxa_set_id", "version", "pat_id", "adm_date", "encounter_key")


def drugs_watermark_load(spark: SparkSession, source_dir: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS,
                         rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Watermark-style drugs load on empty marts."""
    return drugs_on_empty(spark, source_dir, rules, run_ts)


def drugs_keyed_load(spark: SparkSession, source_dir: str,
                     run_ts: dt.datetime = DEFAULT_RUN_TS,
                     rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Key-style drugs load on empty marts."""
    return drugs_on_empty(spark, source_dir, rules, run_ts, keyed=True)


def drugs_high_water_mark(spark: SparkSession, source_dir: str,
                          rules: MartRules = DEFAULT_RULES,
                          mart_root: str | None = None) -> DataFrame:
    """Watermark of the drugs mart as one load on empty marts leaves it."""
    return high_water_mark(_drugs(spark, source_dir, rules, mart_root), rules)


def drug_unmatched_audit(spark: SparkSession, source_dir: str,
                         rules: MartRules = DEFAULT_RULES,
                         mart_root: str | None = None) -> DataFrame:
    """Loaded administrations without a same-day visit."""
    return unmatched_audit(_drugs(spark, source_dir, rules, mart_root))


def administration_status_summary(spark: SparkSession, source_dir: str,
                                  rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Current-version administrations per decoded status."""
    return status_summary(Sources(spark, source_dir).pharm_adm, rules)


def current_clinical_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each order with its number of history versions."""
    return current_orders(Sources(spark, source_dir).clinical_orders)


def order_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose versions disagree on order type."""
    return order_type_changes(Sources(spark, source_dir).clinical_orders)


def patient_drug_monthly_dose(spark: SparkSession, source_dir: str,
                              rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Administered amount per patient, drug, month and unit."""
    return monthly_dose(administered(Sources(spark, source_dir).pharm_adm, rules))


def treatment_courses(spark: SparkSession, source_dir: str, gap_days: int = 45,
                      rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Each patient's courses of drug treatment, separated by long gaps."""
    return courses(administered(Sources(spark, source_dir).pharm_adm, rules), gap_days)


def rxnorm_administration_counts(spark: SparkSession, source_dir: str,
                                 rules: MartRules = DEFAULT_RULES,
                                 mart_root: str | None = None) -> DataFrame:
    """Administrations, patients and drugs per RxNorm code."""
    return rxnorm_counts(_drugs(spark, source_dir, rules, mart_root))


# ---------------------------------------------------------------- reference SQL

_R = DEFAULT_RULES
_FLOOR = sql_ts(_R.history_floor)
_STATUS = ("CASE status_enum " + " ".join(f"WHEN {i} THEN '{label}'" for i, label in enumerate(_R.status_labels))
           + f" ELSE '{_R.other_status_label}' END")

ADMINISTERED_DRUGS_SQL = f"""
SELECT {", ".join(ADM_COLUMNS)} FROM pharm_adm
WHERE adm_ts >= {_FLOOR} AND status_enum IS NOT NULL AND status_enum NOT IN ({", ".join(map(str, _R.excluded_statuses))})
  AND adm_code IS NOT NULL AND adm_code <> {_R.retired_drug_id}
"""

DRUG_LABELS_SQL = """
SELECT a.rxa_set_id, a.version, a.adm_code,
  CASE WHEN a.adm_code <> 0 THEN d.drug_label ELSE coalesce(c.description, ' ') END AS drug_label,
  coalesce(d.generic_name, '') AS drug_generic_name
FROM pharm_adm a LEFT JOIN drug d ON d.drg_id = a.adm_code LEFT JOIN cpt c ON c.prs_id = a.prs_id
WHERE a.adm_code IS NOT NULL
"""

BEST_DRUG_CODES_SQL = """
SELECT med_id, code_set, code_value, code_type, best_match, code_description FROM (
  SELECT *, row_number() OVER (PARTITION BY med_id, code_set ORDER BY best_match DESC NULLS LAST,
    code_value DESC NULLS LAST, code_type DESC NULLS LAST, code_description DESC NULLS LAST) AS rn
  FROM drug_code_map WHERE med_id IS NOT NULL OR rm_id IS NOT NULL) t
WHERE rn = 1
"""

DRUG_SAME_DAY_ENCOUNTER_SQL = f"""
WITH v AS (SELECT DISTINCT pat_id, appt_date, encounter_key FROM ({VISITS_LOAD_SQL}) x WHERE encounter_key IS NOT NULL)
SELECT a.rxa_set_id, a.version, a.pat_id, CAST(a.adm_ts AS DATE) AS adm_date, v.encounter_key
FROM pharm_adm a LEFT JOIN v ON v.pat_id = a.pat_id AND v.appt_date = CAST(a.adm_ts AS DATE)
"""


def _drugs_sql(run_ts: dt.datetime, keyed: bool) -> str:
    ts_test = f"a.adm_ts >= {_FLOOR}" if keyed else f"a.adm_ts > {_FLOOR}"
    return f"""
WITH v AS (SELECT DISTINCT pat_id, appt_date, encounter_key FROM ({VISITS_LOAD_SQL}) x WHERE encounter_key IS NOT NULL),
codes AS (SELECT DISTINCT prs_id, cpt_desc FROM ({CODES_MART_SQL}) m),
b AS ({BEST_DRUG_CODES_SQL}),
a AS (SELECT * FROM ({ADMINISTERED_DRUGS_SQL}) x)
SELECT DISTINCT a.pat_id, CAST(a.adm_ts AS DATE) AS adm_date, a.adm_ts AS adm_start_ts, a.adm_end_ts, a.adm_code,
  CASE WHEN a.adm_code <> 0 THEN d.drug_label ELSE coalesce(k.cpt_desc, ' ') END AS drug_label,
  coalesce(d.generic_name, '') AS drug_generic_name, d.drug_type AS drug_type_id, d.med_id,
  r.code_value AS rxnorm_code, r.code_type AS rxnorm_type, x.code_value AS cvx_code, x.code_type AS cvx_type,
  a.adm_amount, a.adm_units AS adm_units_id, a.adm_route AS adm_route_id, {_STATUS.replace('status_enum', 'a.status_enum')} AS adm_status,
  o.order_type, o.ord_provider AS ordering_provider_id, d.drg_id, a.prs_id, v.encounter_key,
  a.rxa_set_id, a.rxo_set_id, a.orc_set_id, {sql_ts(run_ts)} AS run_date
FROM a
LEFT JOIN drug d ON d.drg_id = a.adm_code
LEFT JOIN codes k ON k.prs_id = a.prs_id
LEFT JOIN (SELECT * FROM clinical_orders WHERE version = 0) o ON o.orc_set_id = a.orc_set_id
LEFT JOIN (SELECT * FROM b WHERE code_set = {_R.rxnorm_code_set}) r ON r.med_id = d.med_id
LEFT JOIN (SELECT * FROM b WHERE code_set = {_R.cvx_code_set}) x ON x.med_id = d.med_id
LEFT JOIN v ON v.pat_id = a.pat_id AND v.appt_date = CAST(a.adm_ts AS DATE)
WHERE {ts_test}
"""


DRUGS_WATERMARK_LOAD_SQL = _drugs_sql(DEFAULT_RUN_TS, keyed=False)
DRUGS_KEYED_LOAD_SQL = _drugs_sql(DEFAULT_RUN_TS, keyed=True)

DRUGS_HIGH_WATER_MARK_SQL = f"""
SELECT coalesce(max(adm_start_ts), {_FLOOR}) AS watermark, count(*) AS prior_rows FROM ({DRUGS_WATERMARK_LOAD_SQL}) d
"""

DRUG_UNMATCHED_AUDIT_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE encounter_key IS NULL) AS unmatched_rows,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE encounter_key IS NULL)) / count(*) END AS unmatched_share,
  max(adm_date) FILTER (WHERE encounter_key IS NULL) AS last_unmatched_date
FROM ({DRUGS_WATERMARK_LOAD_SQL}) d
"""

ADMINISTRATION_STATUS_SUMMARY_SQL = f"""
SELECT {_STATUS} AS adm_status, count(*) AS administrations, count(DISTINCT pat_id) AS patients
FROM pharm_adm WHERE version = 0 GROUP BY 1
"""

CURRENT_CLINICAL_ORDERS_SQL = """
SELECT o.orc_set_id, o.pat_id, o.order_type, o.ord_provider, o.create_ts,
  (SELECT count(*) FROM clinical_orders h WHERE h.orc_set_id = o.orc_set_id AND h.version > 0) AS history_versions
FROM clinical_orders o WHERE o.version = 0
"""

ORDER_VERSION_CHANGES_SQL = """
SELECT orc_set_id, count(*) AS versions, max(order_type) FILTER (WHERE version = 0) AS current_type,
  list_sort(list(DISTINCT order_type) FILTER (WHERE order_type IS NOT NULL)) AS types
FROM clinical_orders GROUP BY orc_set_id HAVING count(DISTINCT order_type) >= 2
"""

PATIENT_DRUG_MONTHLY_DOSE_SQL = f"""
SELECT pat_id, adm_code, date_trunc('month', adm_ts)::DATE AS month, adm_units, count(*) AS administrations,
  sum(adm_amount) AS total_amount
FROM ({ADMINISTERED_DRUGS_SQL}) a WHERE version = 0 AND pat_id IS NOT NULL GROUP BY ALL
"""

RXNORM_ADMINISTRATION_COUNTS_SQL = f"""
SELECT rxnorm_code, count(*) AS administrations, count(DISTINCT pat_id) AS patients, count(DISTINCT adm_code) AS drugs
FROM ({DRUGS_WATERMARK_LOAD_SQL}) d GROUP BY rxnorm_code
"""

TREATMENT_COURSES_SQL = f"""
WITH g AS (SELECT pat_id, CAST(adm_ts AS DATE) AS day, adm_code FROM ({ADMINISTERED_DRUGS_SQL}) x
           WHERE version = 0 AND pat_id IS NOT NULL),
d AS (SELECT DISTINCT pat_id, day FROM g),
s AS (SELECT pat_id, day, coalesce(day - lag(day) OVER w > 45, true) AS starts FROM d WINDOW w AS (PARTITION BY pat_id ORDER BY day)),
c AS (SELECT pat_id, day, CAST(sum(starts::INT) OVER (PARTITION BY pat_id ORDER BY day) AS INTEGER) AS course_no FROM s)
SELECT c.pat_id, c.course_no, min(c.day) AS start_date, max(c.day) AS end_date, count(DISTINCT c.day) AS treatment_days,
  count(*) AS administrations, count(DISTINCT nullif(g.adm_code, 0)) AS drugs
FROM c JOIN g ON g.pat_id = c.pat_id AND g.day = c.day GROUP BY c.pat_id, c.course_no
"""
