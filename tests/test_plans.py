"""Plan shape: built-in expressions only, no cartesian products, and the
history floor reaches the Parquet scan. Plans are inspected, not run."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, rows_of_spark
from conftest import sf_dir
from martforge.operators import relational
from martforge.plans import charges, codes, drugs, nightly, patients, quality, visits
from martforge.sources.marts import MartStore
from martforge.sources.tables import SourceSchemaError, Sources

PLANNED = {
    "patients_mart_refresh": patients.patients_mart_refresh,
    "codes_mart_refresh": codes.codes_mart_refresh,
    "code_usage_summary": codes.code_usage_summary,
    "visits_incremental_load": visits.visits_incremental_load,
    "patient_day_visit_sequence": visits.patient_day_visit_sequence,
    "charges_incremental_load": charges.charges_incremental_load,
    "charge_visit_bridge": charges.charge_visit_bridge,
    "finalised_charges": charges.finalised_charges_query,
    "drugs_watermark_load": drugs.drugs_watermark_load,
    "administered_drugs": drugs.administered_drugs,
    "source_intake_check": quality.source_intake_check,
    "orphan_reference_report": quality.orphan_reference_report,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(PLANNED[name](spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


@pytest.mark.parametrize("load, table", [(charges.charges_incremental_load, "charge"), (drugs.drugs_watermark_load, "pharm_adm")])
def test_loads_scan_their_fact_table_once(spark, load, table):
    assert plan_text(load(spark, sf_dir("sf0.01"))).count(f"/{table}.parquet") == 1


def test_later_charges_loads_compare_only_ids_with_the_history(spark, tmp_path):
    loaded = nightly.load_charges(spark, sf_dir("sf0.001"), str(tmp_path)).where("chg_id IS NOT NULL")
    src, store = Sources(spark, sf_dir("sf0.001")), MartStore(spark, str(tmp_path))
    delta = charges.build_charges(src.charge, src.schedule, src.topog, store.read_full("patients"), store.read_full("codes"),
                                  store.read("visits"), loaded.where("chg_id % 2 = 0"))
    assert "LeftAnti" not in plan_text(delta)
    expected = loaded.where("chg_id % 2 = 1")
    assert expected.count() and not delta.exceptAll(expected).count() and not expected.exceptAll(delta).count()


def test_charges_are_shuffled_without_the_texts_of_their_codes(spark, tmp_path):
    nightly.load_charges(spark, sf_dir("sf0.001"), str(tmp_path))
    src, store = Sources(spark, sf_dir("sf0.001")), MartStore(spark, str(tmp_path))
    text = plan_text(charges.build_charges(src.charge, src.schedule, src.topog, store.read_full("patients"), store.read_full("codes"),
                                           store.read("visits").hint("merge"), None))
    shuffled = [part for part in text.split("\n\n") if ") Exchange" in part and "chg_id" in part]
    assert shuffled and not any("cpt_desc" in part for part in shuffled)


@pytest.mark.parametrize("load, table", [(visits.captured_visit_sets_query, "schedule"), (drugs.drugs_watermark_load, "pharm_adm")])
def test_larger_tables_get_more_tasks(spark, monkeypatch, load, table):
    expected = rows_of_spark(load(spark, sf_dir("sf0.001")))
    size = os.path.getsize(f"{sf_dir('sf0.001')}/{table}.parquet")
    monkeypatch.setattr(relational, "TASK_BYTES", size // 10, raising=False)
    rows = load(spark, sf_dir("sf0.001"))
    assert rows.rdd.getNumPartitions() >= 10
    assert_same_bag(rows_of_spark(rows), expected, table)


def test_history_floor_is_pushed_to_the_scan(spark):
    text = plan_text(charges.finalised_charges_query(spark, sf_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "proc_ts" in line]
    assert scan, "proc_ts floor not pushed down"
    text = plan_text(drugs.administered_drugs(spark, sf_dir("sf0.01")))
    assert any("PushedFilters" in line and "adm_ts" in line for line in text.splitlines())


def test_only_needed_columns_are_read(spark):
    text = plan_text(charges.charge_entry_lag(spark, sf_dir("sf0.01")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("modifier1" not in line and "tpg_id1" not in line for line in schemas)


def test_schema_mismatch_fails_the_intake_check(spark, scratch):
    bad_dir = os.path.join(scratch, "bad_source")
    src = Sources(spark, sf_dir("sf0.001"))
    for name in ("patient", "ident", "cpt", "proc_dim", "schedule", "clinical_orders", "obs_req", "topog",
                 "pharm_adm", "drug", "drug_code_map"):
        src[name].write.mode("overwrite").parquet(os.path.join(bad_dir, f"{name}.parquet"))
    # charge with a text procedure code, made up for the test
    src.charge.withColumn("prs_id", F.col("prs_id").cast("string")).write.mode("overwrite").parquet(
        os.path.join(bad_dir, "charge.parquet"))
    with pytest.raises(SourceSchemaError):
        quality.source_intake_check(spark, bad_dir)
