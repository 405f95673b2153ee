"""Declared schemas of the source tables and of the marts.

Sources are checked against these on read (names and types; nullability is
not enforced because every extract column may hold NULLs).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": T.DecimalType(18, 4),
}


def _schema(spec: str) -> T.StructType:
    """``"a bigint, b string"`` to a StructType of nullable fields."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patient": _schema(
        "pat_id bigint, last_name string, first_name string, middle_name string, "
        "birth_date date, sex string, create_ts timestamp_ntz"
    ),
    "ident": _schema("pat_id bigint, mrn string"),
    "cpt": _schema(
        "prs_id bigint, cpt_code string, hsp_code string, drg_id bigint, description string"
    ),
    "proc_dim": _schema(
        "proc_key bigint, proc_cd string, proc_name string, proc_cat string, proc_group_cat string"
    ),
    "schedule": _schema(
        "sch_id bigint, sch_set_id bigint, pat_id bigint, appt_ts timestamp_ntz, "
        "activity string, short_desc string, location_id bigint, location string, "
        "dept string, staff_id bigint, duration bigint, status string, "
        "create_ts timestamp_ntz, edit_ts timestamp_ntz"
    ),
    "clinical_orders": _schema(
        "orc_set_id bigint, version int, pat_id bigint, order_type int, "
        "ord_provider bigint, create_ts timestamp_ntz, edit_ts timestamp_ntz"
    ),
    "obs_req": _schema(
        "obr_set_id bigint, version int, orc_set_id bigint, prs_id bigint, obs_ts timestamp_ntz"
    ),
    "charge": _schema(
        "chg_id bigint, pat_id bigint, sch_id bigint, prs_id bigint, "
        "proc_ts timestamp_ntz, create_ts timestamp_ntz, reviewed int, void int, "
        "prof_exported int, tech_exported int, modifier1 string, modifier2 string, "
        "modifier3 string, modifier4 string, days_units decimal(18,4), staff_id bigint, "
        "rend_fac_id bigint, tpg_id1 bigint, tpg_id2 bigint, tpg_id3 bigint, tpg_id4 bigint"
    ),
    "topog": _schema("tpg_id bigint, diag_code string, description string"),
    "pharm_adm": _schema(
        "rxa_set_id bigint, version int, rxo_set_id bigint, orc_set_id bigint, "
        "pat_id bigint, adm_ts timestamp_ntz, adm_end_ts timestamp_ntz, adm_code bigint, "
        "adm_amount decimal(18,4), adm_units bigint, adm_route bigint, "
        "status_enum int, prs_id bigint"
    ),
    "drug": _schema(
        "drg_id bigint, drug_label string, generic_name string, drug_type bigint, med_id bigint"
    ),
    "drug_code_map": _schema(
        "med_id bigint, rm_id bigint, code_set int, code_value string, "
        "code_description string, best_match int, code_type string"
    ),
}

# Every status that an appointment revision has had.
SCHEDULE_STATUS = _schema("sst_id bigint, sch_id bigint, status string, status_ts timestamp_ntz")

# Rendering facilities, and the labels of drug types, dose units and routes.
FACILITY = _schema("fac_id bigint, fac_name string")
LABELS = _schema("obd_id bigint, label string")

# Key columns of each source, used by the intake check.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "patient": ("pat_id",),
    "ident": ("pat_id", "mrn"),
    "cpt": ("prs_id",),
    "proc_dim": ("proc_key",),
    "schedule": ("sch_id",),
    "clinical_orders": ("orc_set_id", "version"),
    "obs_req": ("obr_set_id", "version"),
    "charge": ("chg_id",),
    "topog": ("tpg_id",),
    "pharm_adm": ("rxa_set_id", "version"),
    "drug": ("drg_id",),
    "drug_code_map": ("med_id", "code_set", "code_value"),
}

MART_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        "pat_id bigint, mrn string, pat_name string, is_valid string, run_date timestamp_ntz"
    ),
    "codes": _schema(
        "prs_id bigint, cpt_code string, hsp_code string, drg_id bigint, cpt_desc string, "
        "is_administrative string, is_billing string, is_drug string, is_scheduling string, "
        "is_ordering string, proc_cd string, proc_name string, proc_cat string, "
        "proc_group_cat string, proc_key bigint, sch_activity string, run_date timestamp_ntz"
    ),
    "orders": _schema(
        "obr_set_id bigint, orc_set_id bigint, pat_id bigint, order_date date, prs_id bigint, "
        "cpt_code string, hsp_code string, cpt_desc string, ordering_provider_id bigint, "
        "order_create_ts timestamp_ntz, encounter_key string, run_date timestamp_ntz"
    ),
    "visits": _schema(
        "pat_id bigint, appt_date date, sch_set_id bigint, appt_ts timestamp_ntz, "
        "activity string, activity_desc string, sch_loc bigint, provider_id bigint, "
        "duration_hr_min string, set_create_ts timestamp_ntz, encounter_key string, "
        "facility_name string, facility_id int, run_date timestamp_ntz"
    ),
    "charges": _schema(
        "pat_id bigint, appt_date date, encounter_key string, sch_set_id bigint, "
        "appt_ts timestamp_ntz, activity string, sch_loc bigint, sch_provider_id bigint, "
        "chg_pat_id bigint, chg_id bigint, prs_id bigint, cpt_code string, cpt_desc string, "
        "proc_name string, proc_cat string, modifier1 string, modifier2 string, "
        "modifier3 string, modifier4 string, days_units decimal(18,4), "
        "chg_provider_id bigint, rend_fac_id bigint, diag_code1 string, diag_code2 string, "
        "diag_code3 string, diag_code4 string, tpg_id1 bigint, tpg_id2 bigint, "
        "tpg_id3 bigint, tpg_id4 bigint, chg_create_ts timestamp_ntz, run_date timestamp_ntz"
    ),
    "diagnoses": _schema(
        "pat_id bigint, appt_date date, encounter_key string, tpg_id bigint, "
        "diag_code string, diag_desc string, run_date timestamp_ntz"
    ),
    "drugs": _schema(
        "pat_id bigint, adm_date date, adm_start_ts timestamp_ntz, adm_end_ts timestamp_ntz, "
        "adm_code bigint, drug_label string, drug_generic_name string, drug_type_id bigint, "
        "med_id bigint, rxnorm_code string, rxnorm_type string, cvx_code string, "
        "cvx_type string, adm_amount decimal(18,4), adm_units_id bigint, "
        "adm_route_id bigint, adm_status string, order_type int, "
        "ordering_provider_id bigint, drg_id bigint, prs_id bigint, encounter_key string, "
        "rxa_set_id bigint, rxo_set_id bigint, orc_set_id bigint, run_date timestamp_ntz"
    ),
}
