"""A new version of the billing warehouse's procedure dimension: take it over and
see which local codes it touches before coders and billing do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.clinical import ts_literal
from martforge.plans.changes import last_changes, read_next_extract
from martforge.plans.codes import CODES_MART_SQL, CodeClasses, build_codes, snapshot_root
from martforge.rules import DEFAULT_RULES, DEFAULT_RUN_TS, MartRules
from martforge.schemas import SOURCE_SCHEMAS
from martforge.session import new_work_dir
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources
from martforge.sources.warehouse import read_snapshot, write_snapshot


def code_changes(old: DataFrame, new: DataFrame, charge: DataFrame) -> DataFrame:
    """Codes whose billing flag or set of warehouse keys differs between two codes
    marts, and how many charges use them. Key 0 means no match and is no key."""
    def by_code(codes: DataFrame, side: str) -> DataFrame:
        return codes.groupBy("prs_id").agg(F.max("is_billing").alias(f"{side}_billing"),
                                           F.collect_set(F.when(F.col("proc_key") != 0, F.col("proc_key"))).alias(f"{side}_keys"))

    use = charge.groupBy("prs_id").agg(F.count(F.lit(1)).alias("charges"))
    return (
        by_code(old, "was").join(by_code(new, "is"), "prs_id", "full")
        .select("prs_id", "was_billing", "is_billing",
                F.size(F.array_except(F.coalesce("was_keys", F.array()), F.coalesce("is_keys", F.array()))).cast("long").alias("keys_lost"),
                F.size(F.array_except(F.coalesce("is_keys", F.array()), F.coalesce("was_keys", F.array()))).cast("long").alias("keys_gained"))
        .where(~F.col("was_billing").eqNullSafe(F.col("is_billing")) | (F.col("keys_lost") + F.col("keys_gained") > 0))
        .join(use, "prs_id", "left").withColumn("charges", F.coalesce("charges", F.lit(0).cast("long")))
    )


def take_over_dimension(src: Sources, dimension: DataFrame, store: MartStore, snapshots: str, run_id: int,
                        run_ts: dt.datetime, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Replace the local snapshot by ``dimension``, rebuild the codes mart from the
    snapshot and return the codes that this changes."""
    old = store.read_full("codes", before=run_id)
    write_snapshot(dimension.withColumn("snapshot_ts", ts_literal(run_ts)), "proc_dim", snapshots)
    snapshot = read_snapshot(src.spark, "proc_dim", snapshots).drop("snapshot_ts")
    classes = CodeClasses(src.cpt, snapshot, src.schedule, src.obs_req, src.clinical_orders, rules)
    store.replace("codes", build_codes(classes, run_ts), run_id)
    return code_changes(old, store.read_full("codes"), src.charge)


def warehouse_refresh_impact(spark: SparkSession, source_dir: str, mart_root: str | None = None, snapshot_dir: str | None = None,
                             run_id: int = 2, run_ts: dt.datetime = DEFAULT_RUN_TS + dt.timedelta(days=1),
                             rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Take over the warehouse dimension of the next extract. Without a mart folder,
    the codes mart is first built from the present snapshot."""
    src = Sources(spark, source_dir)
    store = MartStore(spark, mart_root or new_work_dir(spark, "marts"))
    if mart_root is None:
        classes = CodeClasses(src.cpt, src.proc_dim, src.schedule, src.obs_req, src.clinical_orders, rules)
        store.replace("codes", build_codes(classes, DEFAULT_RUN_TS), run_id - 1)
    dimension = last_changes(read_next_extract(spark, source_dir), "proc_dim", ["proc_key"], [])
    return take_over_dimension(src, dimension, store, snapshot_dir or snapshot_root(spark), run_id, run_ts, rules)


# ---------------------------------------------------------------- reference SQL

_NEW_DIMENSION = (f"proc_dim AS (SELECT {', '.join(SOURCE_SCHEMAS['proc_dim'].names)} FROM main.next_extract "
                  "WHERE source = 'proc_dim' AND proc_key IS NOT NULL "
                  "QUALIFY row_number() OVER (PARTITION BY proc_key ORDER BY change_id DESC) = 1)")

WAREHOUSE_REFRESH_IMPACT_SQL = f"""
WITH old AS ({CODES_MART_SQL}), new AS (WITH {_NEW_DIMENSION} SELECT * FROM ({CODES_MART_SQL})),
lost AS (SELECT prs_id, count(*) AS n FROM (SELECT DISTINCT prs_id, proc_key FROM old WHERE proc_key <> 0
  EXCEPT SELECT prs_id, proc_key FROM new) GROUP BY prs_id),
gained AS (SELECT prs_id, count(*) AS n FROM (SELECT DISTINCT prs_id, proc_key FROM new WHERE proc_key <> 0
  EXCEPT SELECT prs_id, proc_key FROM old) GROUP BY prs_id),
flags AS (SELECT o.prs_id, max(o.is_billing) AS was_billing, max(n.is_billing) AS is_billing
  FROM old o JOIN new n ON n.prs_id = o.prs_id GROUP BY o.prs_id)
SELECT f.prs_id, f.was_billing, f.is_billing, coalesce(l.n, 0) AS keys_lost, coalesce(g.n, 0) AS keys_gained,
  (SELECT count(*) FROM charge c WHERE c.prs_id = f.prs_id) AS charges
FROM flags f LEFT JOIN lost l ON l.prs_id = f.prs_id LEFT JOIN gained g ON g.prs_id = f.prs_id
WHERE f.was_billing <> f.is_billing OR l.n > 0 OR g.n > 0
"""
