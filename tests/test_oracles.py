"""Each query against its reference SQL, over the sf0.01 tables and the odd
tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, rows_of_duck, rows_of_spark
from conftest import duck_for, sf_dir
from martforge.plans import (changes, charges, codes, corrections, diagnoses, drugs, gaps, nightly, orders, patients, quality, research, summaries,
                             visits, warehouse_refresh)

CASES = {
    "patients_mart_refresh": (patients.patients_mart_refresh, patients.PATIENTS_MART_SQL),
    "test_patient_reasons": (patients.test_patient_reasons, patients.TEST_PATIENT_REASONS_SQL),
    "valid_patients": (patients.valid_patients, patients.VALID_PATIENTS_SQL),
    "administrative_codes": (codes.administrative_codes_query, codes.ADMINISTRATIVE_CODES_SQL),
    "billing_codes": (codes.billing_codes_query, codes.BILLING_CODES_SQL),
    "supply_codes": (codes.supply_codes_query, codes.SUPPLY_CODES_SQL),
    "scheduling_codes": (codes.scheduling_codes_query, codes.SCHEDULING_CODES_SQL),
    "ordering_codes": (codes.ordering_codes_query, codes.ORDERING_CODES_SQL),
    "code_crosswalk": (codes.code_crosswalk_query, codes.CODE_CROSSWALK_SQL),
    "codes_mart_refresh": (codes.codes_mart_refresh, codes.CODES_MART_SQL),
    "code_flag_profile": (codes.code_flag_profile, codes.CODE_FLAG_PROFILE_SQL),
    "warehouse_match_gaps": (codes.warehouse_match_gaps, codes.WAREHOUSE_MATCH_GAPS_SQL),
    "code_usage_summary": (codes.code_usage_summary, codes.CODE_USAGE_SUMMARY_SQL),
    "warehouse_dimension_snapshot": (codes.warehouse_dimension_snapshot, codes.WAREHOUSE_DIMENSION_SNAPSHOT_SQL),
    "captured_visit_sets": (visits.captured_visit_sets_query, visits.CAPTURED_VISIT_SETS_SQL),
    "visits_incremental_load": (visits.visits_incremental_load, visits.VISITS_LOAD_SQL),
    "appointment_encounter_keys": (visits.appointment_encounter_keys, visits.APPOINTMENT_ENCOUNTER_KEYS_SQL),
    "visit_facility_assignment": (visits.visit_facility_assignment, visits.VISIT_FACILITY_ASSIGNMENT_SQL),
    "appointment_activity_descriptions": (visits.appointment_activity_descriptions, visits.APPOINTMENT_ACTIVITY_DESCRIPTIONS_SQL),
    "appointment_durations": (visits.appointment_durations, visits.APPOINTMENT_DURATIONS_SQL),
    "appointment_set_current_revision": (visits.appointment_set_current_revision, visits.APPOINTMENT_SET_CURRENT_REVISION_SQL),
    "patient_day_visit_sequence": (visits.patient_day_visit_sequence, visits.PATIENT_DAY_VISIT_SEQUENCE_SQL),
    "finalised_charges": (charges.finalised_charges_query, charges.FINALISED_CHARGES_SQL),
    "charge_visit_bridge": (charges.charge_visit_bridge, charges.CHARGE_VISIT_BRIDGE_SQL),
    "charge_encounter_keys": (charges.charge_encounter_keys, charges.CHARGE_ENCOUNTER_KEYS_SQL),
    "charge_diagnosis_slots": (charges.charge_diagnosis_slots, charges.CHARGE_DIAGNOSIS_SLOTS_SQL),
    "charges_incremental_load": (charges.charges_incremental_load, charges.CHARGES_LOAD_SQL),
    "charges_without_visit": (charges.charges_without_visit, charges.CHARGES_WITHOUT_VISIT_SQL),
    "monthly_billable_volume": (charges.monthly_billable_volume, charges.MONTHLY_BILLABLE_VOLUME_SQL),
    "rendering_facility_summary": (charges.rendering_facility_summary, charges.RENDERING_FACILITY_SUMMARY_SQL),
    "charge_entry_lag": (charges.charge_entry_lag, charges.CHARGE_ENTRY_LAG_SQL),
    "charge_modifier_usage": (charges.charge_modifier_usage, charges.CHARGE_MODIFIER_USAGE_SQL),
    "charge_patient_mismatch": (charges.charge_patient_mismatch, charges.CHARGE_PATIENT_MISMATCH_SQL),
    "captured_visits_without_charges": (charges.captured_visits_without_charges, charges.CAPTURED_VISITS_WITHOUT_CHARGES_SQL),
    "provider_daily_workload": (charges.provider_daily_workload, charges.PROVIDER_DAILY_WORKLOAD_SQL),
    "daily_diagnoses": (diagnoses.daily_diagnoses, diagnoses.DAILY_DIAGNOSES_SQL),
    "diagnoses_incremental_load": (diagnoses.diagnoses_incremental_load, diagnoses.DIAGNOSES_LOAD_SQL),
    "diagnosis_prevalence": (diagnoses.diagnosis_prevalence, diagnoses.DIAGNOSIS_PREVALENCE_SQL),
    "first_diagnosis_per_patient": (diagnoses.first_diagnosis_per_patient, diagnoses.FIRST_DIAGNOSIS_PER_PATIENT_SQL),
    "administered_drugs": (drugs.administered_drugs, drugs.ADMINISTERED_DRUGS_SQL),
    "drug_labels": (drugs.drug_labels, drugs.DRUG_LABELS_SQL),
    "best_drug_codes": (drugs.best_drug_codes, drugs.BEST_DRUG_CODES_SQL),
    "drug_same_day_encounter": (drugs.drug_same_day_encounter, drugs.DRUG_SAME_DAY_ENCOUNTER_SQL),
    "drugs_watermark_load": (drugs.drugs_watermark_load, drugs.DRUGS_WATERMARK_LOAD_SQL),
    "drugs_keyed_load": (drugs.drugs_keyed_load, drugs.DRUGS_KEYED_LOAD_SQL),
    "drugs_high_water_mark": (drugs.drugs_high_water_mark, drugs.DRUGS_HIGH_WATER_MARK_SQL),
    "drug_unmatched_audit": (drugs.drug_unmatched_audit, drugs.DRUG_UNMATCHED_AUDIT_SQL),
    "administration_status_summary": (drugs.administration_status_summary, drugs.ADMINISTRATION_STATUS_SUMMARY_SQL),
    "current_clinical_orders": (drugs.current_clinical_orders, drugs.CURRENT_CLINICAL_ORDERS_SQL),
    "order_version_changes": (drugs.order_version_changes, drugs.ORDER_VERSION_CHANGES_SQL),
    "patient_drug_monthly_dose": (drugs.patient_drug_monthly_dose, drugs.PATIENT_DRUG_MONTHLY_DOSE_SQL),
    "rxnorm_administration_counts": (drugs.rxnorm_administration_counts, drugs.RXNORM_ADMINISTRATION_COUNTS_SQL),
    "source_intake_check": (quality.source_intake_check, quality.SOURCE_INTAKE_CHECK_SQL),
    "duplicate_mrn_report": (quality.duplicate_mrn_report, quality.DUPLICATE_MRN_REPORT_SQL),
    "orphan_reference_report": (quality.orphan_reference_report, quality.ORPHAN_REFERENCE_REPORT_SQL),
    "invalid_patient_activity": (quality.invalid_patient_activity, quality.INVALID_PATIENT_ACTIVITY_SQL),
    "mrn_linked_patient_groups": (quality.mrn_linked_patient_groups, quality.MRN_LINKED_PATIENT_GROUPS_SQL),
    "patient_activity_summary": (summaries.patient_activity_summary, summaries.PATIENT_ACTIVITY_SUMMARY_SQL),
    "encounter_summary": (summaries.encounter_summary, summaries.ENCOUNTER_SUMMARY_SQL),
    "diagnosis_drug_cohort": (summaries.diagnosis_drug_cohort, summaries.DIAGNOSIS_DRUG_COHORT_SQL),
    "appointment_status_mix": (visits.appointment_status_mix, visits.APPOINTMENT_STATUS_MIX_SQL),
    "mrn_format_audit": (quality.mrn_format_audit, quality.MRN_FORMAT_AUDIT_SQL),
    "refresh_patients_mart": (nightly.refresh_patients_mart, patients.PATIENTS_MART_SQL),
    "refresh_codes_mart": (nightly.refresh_codes_mart, codes.CODES_MART_SQL),
    "load_visits": (nightly.load_visits, visits.VISITS_LOAD_SQL),
    "load_charges": (nightly.load_charges, charges.CHARGES_LOAD_SQL),
    "load_diagnoses": (nightly.load_diagnoses, diagnoses.DIAGNOSES_LOAD_SQL),
    "load_drugs": (nightly.load_drugs, drugs.DRUGS_WATERMARK_LOAD_SQL),
    "load_drugs_keyed": (nightly.load_drugs_keyed, drugs.DRUGS_KEYED_LOAD_SQL),
    "charge_void_reconciliation": (changes.charge_void_reconciliation, changes.CHARGE_VOID_RECONCILIATION_SQL),
    "drug_watermark_skips": (changes.drug_watermark_skips, changes.DRUG_WATERMARK_SKIPS_SQL),
    "visit_reschedule_drift": (changes.visit_reschedule_drift, changes.VISIT_RESCHEDULE_DRIFT_SQL),
    "treatment_courses": (drugs.treatment_courses, drugs.TREATMENT_COURSES_SQL),
    "schedule_view_rebuild": (visits.schedule_view_rebuild, visits.SCHEDULE_VIEW_REBUILD_SQL),
    "visit_responsible_providers": (charges.visit_responsible_providers, charges.VISIT_RESPONSIBLE_PROVIDERS_SQL),
    "mart_correction_run": (corrections.mart_correction_run, corrections.MART_CORRECTION_RUN_SQL),
    "orders_mart_refresh": (orders.orders_mart_refresh, orders.ORDERS_MART_SQL),
    "order_completion": (orders.order_completion, orders.ORDER_COMPLETION_SQL),
    "charge_visit_relink_run": (corrections.charge_visit_relink_run, corrections.CHARGE_VISIT_RELINK_RUN_SQL),
    "drugs_without_visit_reasons": (gaps.drugs_without_visit_reasons, gaps.DRUGS_WITHOUT_VISIT_REASONS_SQL),
    "diagnosis_capture_gaps": (gaps.diagnosis_capture_gaps, gaps.DIAGNOSIS_CAPTURE_GAPS_SQL),
    "omop_event_export": (research.omop_event_export, research.OMOP_EVENT_EXPORT_SQL),
    "warehouse_refresh_impact": (warehouse_refresh.warehouse_refresh_impact, warehouse_refresh.WAREHOUSE_REFRESH_IMPACT_SQL),
    "future_dated_records": (quality.future_dated_records, quality.FUTURE_DATED_RECORDS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(sf_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, ducks, name, folder):
    fn, sql = CASES[name]
    got = rows_of_spark(fn(spark, sf_dir(folder)))
    want = rows_of_duck(ducks[folder], sql)
    assert_same_bag(got, want, f"{name}@{folder}")
