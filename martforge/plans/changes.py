"""What the next extract changes under rows that the marts have already loaded.

The marts are insert-only: a charge voided later, an appointment moved later or
an administration entered late never reaches them. These reports list such rows
so that readers know what is stale and what a correction would touch.

The next extract is one table for several sources: ``change_id``, ``source``
and the columns of each. Incomplete rows are ignored, and of several changes to
one row the last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import match_key
from martforge.operators.relational import best_per_key
from martforge.plans.charges import CHARGES_LOAD_SQL, _loads
from martforge.plans.drugs import (ADMINISTERED_DRUGS_SQL, DRUGS_WATERMARK_LOAD_SQL, _drugs, administered, high_water_mark_column)
from martforge.plans.visits import VISITS_LOAD_SQL, _visits
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import SOURCE_SCHEMAS
from martforge.session import materialize
from martforge.sources.tables import Sources


#: Tables that the next extract changes, with their key and the other columns that are never NULL.
CHANGED_TABLES: dict[str, tuple[list[str], list[str]]] = {
    "schedule": (["sch_id"], ["sch_set_id"]),
    "charge": (["chg_id"], ["pat_id", "create_ts"]),
    "pharm_adm": (["rxa_set_id", "version"], ["rxo_set_id"]),
}


def last_changes(extract: DataFrame, source: str, keys: list[str], required: list[str]) -> DataFrame:
    """Each changed row of ``source`` as it now is, with that table's columns.
    Rows with a NULL in a key or another ``required`` column are incomplete."""
    complete = extract.where(F.col("source") == source).dropna(subset=[*keys, *required])
    columns = SOURCE_SCHEMAS[source].names
    return best_per_key(complete, keys, [F.col("change_id")], [c for c in columns if c not in keys]).select(columns)


def with_changes(src: Sources, extract: DataFrame) -> tuple[dict[str, DataFrame], Sources]:
    """The last change of every row, by table, and the sources as they are after them."""
    changed = {name: materialize(last_changes(extract, name, keys, required), f"{name}-changes")
               for name, (keys, required) in CHANGED_TABLES.items()}
    return changed, src.replaced(**{
        name: src[name].join(rows.select(CHANGED_TABLES[name][0]), CHANGED_TABLES[name][0], "left_anti").select(rows.columns).unionByName(rows)
        for name, rows in changed.items()})


def corrected_charges(charges: DataFrame, extract: DataFrame) -> DataFrame:
    """Loaded charges that are now void, under review again or not exported. A
    NULL flag fails its test."""
    changed = last_changes(extract, "charge", *CHANGED_TABLES["charge"]).select(
        "chg_id", (~F.col("void").eqNullSafe(0)).alias("voided"),
        (~F.col("reviewed").eqNullSafe(1)).alias("unreviewed"),
        (~F.col("prof_exported").eqNullSafe(1) & ~F.col("tech_exported").eqNullSafe(1)).alias("unexported"))
    loaded = charges.groupBy("chg_id").agg(
        *[F.max(c).alias(c) for c in ("pat_id", "prs_id", "appt_date", "days_units")],
        F.count(F.lit(1)).alias("mart_rows"))
    return (loaded.join(changed.where("voided OR unreviewed OR unexported"), "chg_id")
            .select("chg_id", "pat_id", "prs_id", "appt_date", "days_units",
                    "voided", "unreviewed", "unexported", "mart_rows"))


def skipped_administrations(pharm_adm: DataFrame, extract: DataFrame, drugs: DataFrame,
                            rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Administrations given at or before the drugs mart's watermark that the
    mart lacks: no watermark load will ever take them."""
    keys, required = CHANGED_TABLES["pharm_adm"]
    changed = last_changes(extract, "pharm_adm", keys, required)
    now = pharm_adm.join(changed.select(keys), keys, "left_anti").unionByName(changed)
    watermark = high_water_mark_column(drugs, rules)
    known = pharm_adm.select(F.col("rxa_set_id").alias("_known")).distinct()
    return (
        administered(now, rules).where(F.col("adm_ts") <= watermark)
        .join(drugs.select("rxa_set_id").distinct(), "rxa_set_id", "left_anti")
        .join(known, F.col("rxa_set_id") == F.col("_known"), "left")
        .select(*keys, "pat_id", "adm_ts", "adm_code", "adm_amount", "status_enum",
                watermark.alias("watermark"), F.col("_known").isNotNull().alias("known_before"))
    )


def moved_visits(visits: DataFrame, schedule: DataFrame, extract: DataFrame) -> DataFrame:
    """Loaded appointment sets with a newer revision on another day or with
    another status."""
    loaded = (schedule.join(visits.select("sch_set_id").distinct(), "sch_set_id", "left_semi")
              .groupBy("sch_set_id").agg(F.max(F.struct("sch_id", "appt_ts", "status")).alias("loaded")))
    current = (extract.where((F.col("source") == "schedule") & F.col("sch_id").isNotNull())
               .groupBy("sch_set_id").agg(F.max(F.struct("sch_id", "change_id", "appt_ts", "status")).alias("current")))
    day = {side: F.to_date(f"{side}.appt_ts") for side in ("loaded", "current")}
    return (
        loaded.join(current, "sch_set_id").where("current.sch_id > loaded.sch_id")
        .select("sch_set_id",
                *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                  for c in ("sch_id", "appt_ts", "status") for side in ("loaded", "current")],
                (~day["loaded"].eqNullSafe(day["current"])).alias("date_changed"),
                (~match_key(F.col("loaded.status")).eqNullSafe(match_key(F.col("current.status")))).alias("status_changed"))
        .where("date_changed OR status_changed")
    )


# ---------------------------------------------------------------- queries

def read_next_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """All that the source systems have sent since the tables were extracted."""
    return spark.read.parquet(f"{source_dir}/next_extract.parquet")


def charge_void_reconciliation(spark: SparkSession, source_dir: str,
                               rules: MartRules = DEFAULT_RULES,
                               mart_root: str | None = None) -> DataFrame:
    """Loaded charges that the source has since taken back."""
    charges = _loads(spark, source_dir, rules, DEFAULT_RUN_TS, mart_root)[4]
    return corrected_charges(charges, read_next_extract(spark, source_dir))


def drug_watermark_skips(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                         mart_root: str | None = None) -> DataFrame:
    """Administrations that only a keyed drugs load would add."""
    drugs = materialize(_drugs(spark, source_dir, rules, mart_root).select("rxa_set_id", "adm_start_ts"), "drugs")
    return skipped_administrations(Sources(spark, source_dir).pharm_adm, read_next_extract(spark, source_dir), drugs, rules)


def visit_reschedule_drift(spark: SparkSession, source_dir: str, rules: MartRules = DEFAULT_RULES,
                           mart_root: str | None = None) -> DataFrame:
    """Loaded visits that have since been moved or changed their status."""
    visits = _visits(spark, source_dir, rules, mart_root=mart_root)[3]
    return moved_visits(visits, Sources(spark, source_dir).schedule, read_next_extract(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

CHARGE_VOID_RECONCILIATION_SQL = f"""
WITH m AS ({CHARGES_LOAD_SQL}),
n AS (SELECT * FROM next_extract WHERE source = 'charge' AND chg_id IS NOT NULL AND pat_id IS NOT NULL
        AND create_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY chg_id ORDER BY change_id DESC) = 1),
x AS (SELECT chg_id, void IS DISTINCT FROM 0 AS voided, reviewed IS DISTINCT FROM 1 AS unreviewed,
        prof_exported IS DISTINCT FROM 1 AND tech_exported IS DISTINCT FROM 1 AS unexported FROM n)
SELECT m.chg_id, max(m.pat_id) AS pat_id, max(m.prs_id) AS prs_id, max(m.appt_date) AS appt_date,
  max(m.days_units) AS days_units, x.voided, x.unreviewed, x.unexported, count(*) AS mart_rows
FROM m JOIN x ON x.chg_id = m.chg_id WHERE x.voided OR x.unreviewed OR x.unexported
GROUP BY m.chg_id, x.voided, x.unreviewed, x.unexported
"""

_NOW = """
(SELECT * EXCLUDE (nth) FROM (
   SELECT rxa_set_id, version, rxo_set_id, orc_set_id, pat_id, adm_ts, adm_end_ts, adm_code, adm_amount, adm_units,
     adm_route, status_enum, prs_id, row_number() OVER (PARTITION BY rxa_set_id, version ORDER BY change_id DESC) AS nth
   FROM next_extract WHERE source = 'pharm_adm' AND rxa_set_id IS NOT NULL AND version IS NOT NULL AND rxo_set_id IS NOT NULL)
 WHERE nth = 1)
"""

DRUG_WATERMARK_SKIPS_SQL = f"""
WITH m AS MATERIALIZED ({DRUGS_WATERMARK_LOAD_SQL}), changed AS {_NOW},
now_adm AS (SELECT * FROM pharm_adm p WHERE NOT EXISTS (
    SELECT 1 FROM changed c WHERE c.rxa_set_id = p.rxa_set_id AND c.version = p.version)
  UNION ALL SELECT * FROM changed),
given AS ({ADMINISTERED_DRUGS_SQL.replace("FROM pharm_adm", "FROM now_adm")})
SELECT rxa_set_id, version, pat_id, adm_ts, adm_code, adm_amount, status_enum,
  (SELECT max(adm_start_ts) FROM m) AS watermark,
  rxa_set_id IN (SELECT rxa_set_id FROM pharm_adm) AS known_before
FROM given WHERE adm_ts <= (SELECT max(adm_start_ts) FROM m) AND rxa_set_id NOT IN (SELECT rxa_set_id FROM m)
"""

VISIT_RESCHEDULE_DRIFT_SQL = f"""
WITH v AS ({VISITS_LOAD_SQL}),
l AS (SELECT * FROM schedule WHERE sch_set_id IN (SELECT sch_set_id FROM v)
      QUALIFY row_number() OVER (PARTITION BY sch_set_id ORDER BY sch_id DESC) = 1),
c AS (SELECT * FROM next_extract WHERE source = 'schedule' AND sch_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sch_set_id ORDER BY sch_id DESC, change_id DESC) = 1),
b AS (SELECT l.sch_set_id, l.sch_id AS loaded_sch_id, c.sch_id AS current_sch_id, l.appt_ts AS loaded_appt_ts,
        c.appt_ts AS current_appt_ts, l.status AS loaded_status, c.status AS current_status,
        CAST(l.appt_ts AS DATE) IS DISTINCT FROM CAST(c.appt_ts AS DATE) AS date_changed,
        lower(rtrim(l.status, ' ')) IS DISTINCT FROM lower(rtrim(c.status, ' ')) AS status_changed
      FROM l JOIN c ON c.sch_set_id = l.sch_set_id AND c.sch_id > l.sch_id)
SELECT * FROM b WHERE date_changed OR status_changed
"""
