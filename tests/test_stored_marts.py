"""Reports over stored marts give what they give when they build the marts."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_bag, rows_of_duck, rows_of_spark
from conftest import duck_for, sf_dir
from martforge.plans import changes, charges, diagnoses, drugs, nightly, summaries

REPORTS = {
    "charge_encounter_keys": (charges.charge_encounter_keys, charges.CHARGE_ENCOUNTER_KEYS_SQL),
    "charges_without_visit": (charges.charges_without_visit, charges.CHARGES_WITHOUT_VISIT_SQL),
    "monthly_billable_volume": (charges.monthly_billable_volume, charges.MONTHLY_BILLABLE_VOLUME_SQL),
    "visit_responsible_providers": (charges.visit_responsible_providers, charges.VISIT_RESPONSIBLE_PROVIDERS_SQL),
    "daily_diagnoses": (diagnoses.daily_diagnoses, diagnoses.DAILY_DIAGNOSES_SQL),
    "diagnosis_prevalence": (diagnoses.diagnosis_prevalence, diagnoses.DIAGNOSIS_PREVALENCE_SQL),
    "first_diagnosis_per_patient": (diagnoses.first_diagnosis_per_patient, diagnoses.FIRST_DIAGNOSIS_PER_PATIENT_SQL),
    "diagnosis_drug_cohort": (summaries.diagnosis_drug_cohort, summaries.DIAGNOSIS_DRUG_COHORT_SQL),
    "drug_same_day_encounter": (drugs.drug_same_day_encounter, drugs.DRUG_SAME_DAY_ENCOUNTER_SQL),
    "drugs_high_water_mark": (drugs.drugs_high_water_mark, drugs.DRUGS_HIGH_WATER_MARK_SQL),
    "drug_unmatched_audit": (drugs.drug_unmatched_audit, drugs.DRUG_UNMATCHED_AUDIT_SQL),
    "rxnorm_administration_counts": (drugs.rxnorm_administration_counts, drugs.RXNORM_ADMINISTRATION_COUNTS_SQL),
    "patient_activity_summary": (summaries.patient_activity_summary, summaries.PATIENT_ACTIVITY_SUMMARY_SQL),
    "encounter_summary": (summaries.encounter_summary, summaries.ENCOUNTER_SUMMARY_SQL),
    "charge_void_reconciliation": (changes.charge_void_reconciliation, changes.CHARGE_VOID_RECONCILIATION_SQL),
    "drug_watermark_skips": (changes.drug_watermark_skips, changes.DRUG_WATERMARK_SKIPS_SQL),
    "visit_reschedule_drift": (changes.visit_reschedule_drift, changes.VISIT_RESCHEDULE_DRIFT_SQL),
}


@pytest.fixture(scope="module")
def mart_root(spark, scratch):
    root = os.path.join(scratch, "stored")
    nightly.run_nightly(spark, sf_dir("sf0.01"), root, 1, nightly.DEFAULT_RUN_TS)
    return root


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_over_stored_marts(spark, mart_root, name):
    report, sql = REPORTS[name]
    df = report(spark, sf_dir("sf0.01"), mart_root=mart_root)
    assert_same_bag(rows_of_spark(df), rows_of_duck(duck_for(sf_dir("sf0.01")), sql), name)
    assert not any(f.endswith("/patient.parquet") for f in df.inputFiles()), "the marts were built anew"
