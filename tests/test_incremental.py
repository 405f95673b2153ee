"""Two-run behaviour of the nightly run: bootstrap, increment, unchanged
rerun, retry of the same run, and the two drug load styles."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, rows_of_duck, rows_of_spark
from conftest import duck_for, sf_dir
from martforge.plans import nightly
from martforge.schemas import MART_SCHEMAS, SOURCE_SCHEMAS
from martforge.sources.marts import MartStore
from martforge.sources.tables import Sources

RUN1 = dt.datetime(2018, 1, 1, 2, 0)
RUN2 = dt.datetime(2018, 1, 2, 2, 0)
CUTOFF = "2018-01-01 00:00:00"


@pytest.fixture(scope="module")
def early_sources(spark, scratch):
    """The sf0.01 tables as they stood at the cutoff: later appointments,
    charges and administrations have not happened yet."""
    full = sf_dir("sf0.01")
    out = os.path.join(scratch, "early")
    src = Sources(spark, full)
    cutoff = F.lit(CUTOFF).cast("timestamp_ntz")
    later = {"schedule": "create_ts", "charge": "create_ts", "pharm_adm": "adm_ts"}
    for name in SOURCE_SCHEMAS:
        df = src[name]
        if name in later:
            df = df.where(F.col(later[name]) < cutoff)
        df.write.mode("overwrite").parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _report(df):
    return {r["mart"]: (r["mart_rows"], r["run_rows"]) for r in df.collect()}


def test_bootstrap_report_matches_the_loads(spark, scratch):
    root = os.path.join(scratch, "boot")
    got = rows_of_spark(nightly.nightly_mart_run(spark, sf_dir("sf0.01"), mart_root=root))
    want = rows_of_duck(duck_for(sf_dir("sf0.01")), nightly.NIGHTLY_MART_RUN_SQL)
    assert_same_bag(got, want, "bootstrap report")


def test_increment_rerun_and_retry(spark, scratch, early_sources):
    root = os.path.join(scratch, "incr")
    store = MartStore(spark, root)
    first = _report(nightly.run_nightly(spark, early_sources, root, 1, RUN1))
    old = {m: rows_of_spark(store.read(m, upto=1)) for m in nightly.INCREMENTAL}

    second = _report(nightly.run_nightly(spark, sf_dir("sf0.01"), root, 2, RUN2))
    for mart in nightly.INCREMENTAL:
        # old rows never change; full = old + delta
        assert_same_bag(rows_of_spark(store.read(mart, upto=1)), old[mart], f"{mart} old rows")
        assert second[mart][0] == first[mart][0] + second[mart][1]
        assert store.delta(mart, 2).count() == second[mart][1]
    assert second["charges"][1] > 0 and second["visits"][1] > 0

    # an unchanged rerun adds nothing
    third = _report(nightly.run_nightly(spark, sf_dir("sf0.01"), root, 3, RUN2))
    for mart in nightly.INCREMENTAL:
        assert third[mart] == (second[mart][0], 0)
        assert store.delta(mart, 3).count() == 0

    # retrying run 2 after a stop rewrites only its own partition
    again = _report(nightly.run_nightly(spark, sf_dir("sf0.01"), root, 2, RUN2))
    for mart in nightly.INCREMENTAL:
        assert again[mart] == second[mart]

    # a charge is loaded once across runs, and the charge keys equal a rebuild's
    charges = store.read("charges", upto=2)
    boot = MartStore(spark, os.path.join(scratch, "boot"))
    if os.path.exists(boot.path("charges")):
        assert (set(r[0] for r in charges.select("chg_id").distinct().collect())
                == set(r[0] for r in boot.read("charges").select("chg_id").distinct().collect()))
    old_ids = store.read("charges", upto=1).select("chg_id").distinct()
    assert store.delta("charges", 2).join(old_ids, "chg_id").count() == 0

    # repeating run 1 after run 2 has loaded rows neither loads nor loses a key
    keys = {"visits": ["sch_set_id"], "charges": ["chg_id"], "drugs": ["rxa_set_id", "adm_start_ts"],
            "diagnoses": ["pat_id", "appt_date", "tpg_id"]}
    before = {m: store.read(m).select(key).distinct().count() for m, key in keys.items()}
    nightly.run_nightly(spark, sf_dir("sf0.01"), root, 1, RUN1)
    for mart, key in keys.items():
        runs = store.read_runs(mart).groupBy(*key).agg(F.count_distinct("run_id").alias("runs"))
        assert runs.where("runs > 1").count() == 0, mart
        assert runs.count() == before[mart], mart


def test_watermark_skips_late_rows_and_keyed_load_takes_them(spark, scratch, early_sources):
    root = os.path.join(scratch, "late")
    store = MartStore(spark, root)
    nightly.run_nightly(spark, early_sources, root, 1, RUN1)
    watermark = store.read("drugs").agg(F.max("adm_start_ts")).first()[0]
    assert watermark is not None

    # a late administration: new set id, dated before the watermark (made up for the test)
    src = Sources(spark, early_sources)
    late = (src.pharm_adm.where((F.col("status_enum") == 3) & (F.col("adm_code") > 0)
                                & (F.col("adm_code") != 929)).limit(1)
            .withColumn("rxa_set_id", F.lit(9_000_000_000_001))
            .withColumn("adm_ts", F.lit("2015-06-01 10:00:00").cast("timestamp_ntz")))
    late_dir = os.path.join(scratch, "late_src")
    for name in SOURCE_SCHEMAS:
        df = src[name] if name != "pharm_adm" else src.pharm_adm.unionByName(late)
        df.write.mode("overwrite").parquet(os.path.join(late_dir, f"{name}.parquet"))
    src2 = Sources(spark, late_dir)

    nightly.run_drugs(src2, store, 2, nightly.DEFAULT_RULES, RUN2)
    assert store.delta("drugs", 2).where(F.col("rxa_set_id") == 9_000_000_000_001).count() == 0

    keyed_root = os.path.join(scratch, "late_keyed")
    keyed = MartStore(spark, keyed_root)
    nightly.run_nightly(spark, early_sources, keyed_root, 1, RUN1, keyed_drugs=True)
    nightly.run_drugs(src2, keyed, 2, nightly.DEFAULT_RULES, RUN2, keyed=True)
    delta = keyed.delta("drugs", 2)
    assert delta.where(F.col("rxa_set_id") == 9_000_000_000_001).count() == 1
    assert delta.select("rxa_set_id").distinct().count() == 1


def test_mart_schemas_are_declared(spark, scratch):
    root = os.path.join(scratch, "boot")
    store = MartStore(spark, root)
    if not os.path.exists(store.path("visits")):
        nightly.nightly_mart_run(spark, sf_dir("sf0.01"), mart_root=root).collect()
    for mart in ("patients", "codes"):
        assert store.read_full(mart).schema == MART_SCHEMAS[mart]
    for mart in nightly.INCREMENTAL:
        got = [(f.name, f.dataType) for f in store.read(mart).schema.fields]
        assert got == [(f.name, f.dataType) for f in MART_SCHEMAS[mart].fields]
