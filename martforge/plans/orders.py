"""Orders mart: current observation requests with their order, code and same-day
encounter; and whether each was ever carried out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.clinical import day_of, sql_ts, ts_literal
from martforge.functions.text import match_key
from martforge.operators.relational import left_join_skipping_nulls
from martforge.plans.drugs import same_day_keys
from martforge.plans.visits import VISITS_LOAD_SQL, _visits, is_captured
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.session import new_work_dir
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources


def build_orders(obs_req: DataFrame, clinical_orders: DataFrame, cpt: DataFrame, visits: DataFrame,
                 rules: MartRules = DEFAULT_RULES, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The orders mart (full refresh). A request counts if any version of its order
    is an observation order; patient and provider are those of the current version."""
    observation = clinical_orders.where(F.col("order_type") == rules.observation_order_type).select("orc_set_id").distinct()
    current = clinical_orders.where("version = 0").select(
        "orc_set_id", "pat_id", F.col("ord_provider").alias("ordering_provider_id"), F.col("create_ts").alias("order_create_ts"))
    codes = cpt.select("prs_id", "cpt_code", "hsp_code", F.col("description").alias("cpt_desc"))
    rows = (obs_req.where((F.col("version") == 0) & (F.col("obs_ts") >= ts_literal(rules.history_floor)))
            .join(observation, "orc_set_id", "left_semi").join(codes, "prs_id").join(current, "orc_set_id", "left")
            .withColumn("order_date", day_of("obs_ts")))
    rows = left_join_skipping_nulls(rows, same_day_keys(visits), [("pat_id", "_vpat"), ("order_date", "_vday")], "obr_set_id")
    return rows.withColumn("run_date", ts_literal(run_ts))


def _next_day(orders: DataFrame, code: Column, events: DataFrame, name: str) -> DataFrame:
    """Add the first day of ``events`` (pat_id, code, day) on or after the order date.

    Orders and events of a patient and code are read in one pass by date, so that
    many of both never meet in pairs."""
    days = events.where("pat_id IS NOT NULL AND code IS NOT NULL AND day IS NOT NULL").distinct()
    both = orders.withColumn("code", code).unionByName(
        days.select("pat_id", "code", F.col("day").alias("order_date"), "day"), allowMissingColumns=True)
    from_here = Window.partitionBy("pat_id", "code").orderBy("order_date").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return both.withColumn(name, F.min("day").over(from_here)).where("obr_set_id IS NOT NULL").drop("code", "day")


def completion(orders: DataFrame, schedule: DataFrame, charge: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """When each order was first carried out, by an appointment for its activity
    and by a charge for its code."""
    appointments = schedule.where(is_captured(rules)).select("pat_id", match_key("activity").alias("code"), day_of("appt_ts").alias("day"))
    charges = charge.where("void = 0").select("pat_id", F.col("prs_id").alias("code"), day_of("proc_ts").alias("day"))
    known = orders.where("pat_id IS NOT NULL").select("obr_set_id", "pat_id", "prs_id", "order_date", "hsp_code")
    found = _next_day(known, match_key("hsp_code"), appointments.where("code <> ''"), "appt_date")
    found = _next_day(found, F.col("prs_id"), charges, "charge_date")
    return found.select("obr_set_id", "pat_id", "prs_id", "order_date", "appt_date", "charge_date",
                        F.expr("appt_date IS NULL AND charge_date IS NULL").alias("is_open"))


# ---------------------------------------------------------------- queries

def orders_mart_refresh(spark: SparkSession, source_dir: str, mart_root: str | None = None, run_id: int = 1,
                        run_ts: dt.datetime = DEFAULT_RUN_TS, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Replace the orders mart and return it as written. The visits mart is that
    under ``mart_root``, or else as a first load builds it."""
    src, _, _, visits = _visits(spark, source_dir, rules, run_ts, mart_root)
    store = MartStore(spark, mart_root or new_work_dir(spark, "orders"))
    store.replace("orders", build_orders(src.obs_req, src.clinical_orders, src.cpt, visits, rules, run_ts), run_id)
    return store.read_full("orders")


def order_completion(spark: SparkSession, source_dir: str, mart_root: str | None = None, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Orders with the days on which they were carried out, for following up the rest."""
    src = Sources(spark, source_dir)
    orders = orders_mart_refresh(spark, source_dir, rules=rules) if mart_root is None else MartStore(spark, mart_root).read_full("orders")
    return completion(orders, src.schedule, src.charge, rules)


# ---------------------------------------------------------------- reference SQL

_R = DEFAULT_RULES

ORDERS_MART_SQL = f"""
WITH v AS (SELECT DISTINCT pat_id, appt_date, encounter_key FROM ({VISITS_LOAD_SQL}) WHERE encounter_key IS NOT NULL)
SELECT r.obr_set_id, r.orc_set_id, o.pat_id, CAST(r.obs_ts AS DATE) AS order_date, r.prs_id, c.cpt_code, c.hsp_code,
  c.description AS cpt_desc, o.ord_provider AS ordering_provider_id, o.create_ts AS order_create_ts, v.encounter_key,
  {sql_ts(DEFAULT_RUN_TS)} AS run_date
FROM obs_req r JOIN cpt c ON c.prs_id = r.prs_id
LEFT JOIN clinical_orders o ON o.orc_set_id = r.orc_set_id AND o.version = 0
LEFT JOIN v ON v.pat_id = o.pat_id AND v.appt_date = CAST(r.obs_ts AS DATE)
WHERE r.version = 0 AND r.obs_ts >= {sql_ts(_R.history_floor)}
  AND r.orc_set_id IN (SELECT orc_set_id FROM clinical_orders WHERE order_type = {_R.observation_order_type})
"""

ORDER_COMPLETION_SQL = f"""
WITH o AS (SELECT * FROM ({ORDERS_MART_SQL}) WHERE pat_id IS NOT NULL),
a AS (SELECT o.obr_set_id, min(CAST(s.appt_ts AS DATE)) AS d FROM o JOIN schedule s ON s.pat_id = o.pat_id
  AND lower(rtrim(s.activity, ' ')) = lower(rtrim(o.hsp_code, ' ')) AND rtrim(o.hsp_code, ' ') <> ''
  AND lower(rtrim(s.status, ' ')) IN ({", ".join(f"'{s.lower()}'" for s in _R.captured_statuses)})
  AND CAST(s.appt_ts AS DATE) >= o.order_date GROUP BY o.obr_set_id),
c AS (SELECT o.obr_set_id, min(CAST(h.proc_ts AS DATE)) AS d FROM o JOIN charge h ON h.pat_id = o.pat_id AND h.prs_id = o.prs_id
  AND h.void = 0 AND CAST(h.proc_ts AS DATE) >= o.order_date GROUP BY o.obr_set_id)
SELECT o.obr_set_id, o.pat_id, o.prs_id, o.order_date, a.d AS appt_date, c.d AS charge_date, a.d IS NULL AND c.d IS NULL AS is_open
FROM o LEFT JOIN a ON a.obr_set_id = o.obr_set_id LEFT JOIN c ON c.obr_set_id = o.obr_set_id
"""
