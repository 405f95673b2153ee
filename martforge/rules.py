"""Site rules: every literal list and threshold the mart jobs use.

The values below are the site's curation rules. They are data, not code, so a
deployment can pass its own ``MartRules`` to any builder. Text values are
compared after right-trimming and lower-casing (see ``functions.text``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class MartRules:
    # Inclusive start of loaded history for visits, charges, drugs and requests.
    history_floor: dt.datetime = dt.datetime(2010, 1, 1)

    # Patients: display names that mark test, QA and placeholder records.
    test_name_list: tuple[str, ...] = ("HOLD, SLOT", "TRAINING, PATIENT")
    # LIKE patterns over the display name; '_' is a one-character wildcard.
    test_name_patterns: tuple[str, ...] = (
        "ZZ%", "XX%", "%TEST%", "%PHANTOM%", "%DO NOT%", "%DAILY_QA%",
    )
    # Placeholder patient id.
    sentinel_patient_id: int = 0
    # Sentinel MRN values.
    sentinel_mrns: tuple[str, ...] = ("0000000", "1234567", "9999999")

    # Codes: hsp_code values of administrative activities.
    admin_hsp_codes: tuple[str, ...] = (
        "MTG-STAFF", "BREAK", "PAPERWORK", "PHONE", "HOLDSLOT", "ROUNDS-AM",
        "TUMOR-BD", "VACATION", "CHART-REV", "NOSHOW-FEE", "MACHINE-QA",
        "INTERPRETER",
    )
    # Codes: cpt_code categories of administrative codes.
    admin_cpt_categories: tuple[str, ...] = ("Admin", "Clerical", "Records")
    # Codes: cpt_code marking a retired code, and the prefix of invalid ones.
    retired_cpt_code: str = "x"
    invalid_cpt_prefix: str = "X99"
    # Codes: hsp_code prefix that marks an admin code when cpt_code is blank.
    admin_hsp_prefix_when_blank: str = "X"
    # Codes: cpt_code categories of scheduling activities.
    scheduling_categories: tuple[str, ...] = ("Sched", "OV", "Visit")
    # Warehouse: first letters of HCPCS supply and drug codes.
    hcpcs_first_letters: tuple[str, ...] = ("A", "C", "G", "J", "P", "Q", "S")
    # Warehouse: placeholder procedure code that keeps its key but no attributes.
    warehouse_placeholder_code: str = "?"
    # Drug-waste modifier that marks a supply code on its own.
    waste_modifier: str = "JW"
    # Characters of a local code compared with a warehouse code.
    warehouse_code_length: int = 5
    # Order type of observation and referral orders.
    observation_order_type: int = 1

    # Appointments: statuses of captured (completed or checked-in) appointments.
    captured_statuses: tuple[str, ...] = ("C", "CO", "CI")
    # Appointments: cancelled, no-show and still-scheduled (future) statuses.
    cancelled_statuses: tuple[str, ...] = ("X",)
    no_show_statuses: tuple[str, ...] = ("NS",)
    scheduled_statuses: tuple[str, ...] = ("S",)
    # Reporting facilities: (name, id) by department, location and activity.
    satellite_dept: str = "MEDONC"
    satellite_location: str = "Riverside Clinic"
    satellite_facility: tuple[str, int] = ("CC Riverside", 77)
    radiation_dept: str = "RADONC"
    special_activity: str = "SRS"
    special_facility: tuple[str, int] = ("CC Radiosurgery", 89)
    radiation_facility: tuple[str, int] = ("CC Radiation", 102)
    default_facility: tuple[str, int] = ("CC Main", 5)

    # Drugs: administration statuses that were not given (Void, Hold, Pending).
    excluded_statuses: tuple[int, ...] = (1, 4, 7)
    # Drugs: the retired drug dictionary entry.
    retired_drug_id: int = 929
    # Drugs: status_enum labels 0-7, and the label of any other value.
    status_labels: tuple[str, ...] = (
        "Unknown", "Void", "Close", "Complete", "Hold", "Approve",
        "Process Lock", "Pending",
    )
    other_status_label: str = "other"
    # Vocabulary code sets.
    rxnorm_code_set: int = 1
    cvx_code_set: int = 2

    # Charges entered more than this many hours after the procedure are late.
    late_charge_hours: int = 720

    # Blank fill for warehouse attributes and the scheduling activity.
    blank_fill: str = " "


DEFAULT_RULES = MartRules()

# Run timestamp used when a query is run without an explicit one, so that
# repeated runs give identical results.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
