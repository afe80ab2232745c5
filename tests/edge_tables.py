"""A tiny set of clinical tables built to hit the edge cases of the indicator rules.

All names, ids and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

D = dt.date
T = dt.datetime


def dec(x):
    return None if x is None else Decimal(str(x))


ORG_UNITS = [
    (1, "Region A", 1, None),
    (2, "District A1", 2, 1),
    (3, "Facility X", 3, 2),
    (4, "SHC X1", 4, 3),
    (5, "Village under X", 5, 3),  # level 4 skipped
    (6, "Facility X", 3, 1),  # same name under another parent
    (7, "Loop A", 3, 8),
    (8, "Loop B", 4, 7),  # two units that are each other's parent
    (9, "Orphan", 4, 999),  # parent names no unit
    (10, "Global", 1, None),
    (11, "UNKNOWN", 3, 10),
]
ORG_SCHEMA = "id long, name string, level int, parent_id long"

PATIENTS = [
    # id, name, gender, phone, status, registration, birth, death, unit
    (101, "Ana", "P", "0812-3456-7890", "ALIVE", T(2025, 1, 1), D(1960, 1, 1), None, 4),
    (102, "Budi", "L", "12-34", "ALIVE", T(2025, 3, 15, 10, 0), D(1970, 2, 2), None, None),
    (103, "Citra", "P", "+62 812 0000 1111", "DEAD", T(2025, 1, 20), D(1950, 3, 3), None, 4),
    (104, "Dewi", "P", "0812 9999 0000", "ALIVE", T(2025, 12, 31), D(1955, 4, 4), None, 5),
    (105, "Eko", "L", "0813-1111-2222", "dead", T(2025, 2, 1), D(1965, 5, 5), D(2025, 6, 10), 6),
    (106, "Fajar", "L", "0813-2222-3333", "ALIVE", T(2026, 11, 30, 23, 0), D(1980, 6, 6), D(2026, 1, 1), 4),
    (107, "Gita", "P", None, "ALIVE", T(2027, 3, 1), D(1990, 7, 7), None, 4),  # registers after the as-of date
]
PATIENT_SCHEMA = (
    "patient_id long, patient_name string, gender string, phone_number string, patient_status string, "
    "registration_date timestamp_ntz, birth_date date, death_date date, org_unit_id long"
)

ENCOUNTERS = [
    (1, 101, T(2025, 2, 10), 4),
    (2, 101, T(2025, 3, 5, 9, 30), 4),
    (3, 101, T(2025, 3, 5, 9, 30, 1), 4),
    (4, 102, T(2025, 3, 20), None),  # visit only
    (5, 103, T(2025, 5, 1), 4),
    (6, 104, T(2025, 6, 1), 5),  # before registration
    (7, 104, T(2026, 11, 2), 5),
    (8, 105, T(2025, 3, 3), 6),
    (9, 106, T(2026, 12, 14), 4),
    (10, 101, T(2026, 12, 20), 4),  # after the as-of date, same month
    (11, 101, T(2027, 2, 1), 4),  # after the as-of month
    (12, 104, T(2026, 12, 1), 5),
]
ENC_SCHEMA = "id long, patient_id long, encounter_date timestamp_ntz, org_unit_id long"

BLOOD_PRESSURES = [
    (1, 1, dec(150), dec(95)),
    (2, 3, dec(139.5), None),  # half missing
    (3, 6, dec(120), dec(70)),
    (4, 7, None, dec(90)),  # high diastolic alone
    (5, 8, dec(129), dec(79)),
    (6, 9, dec(140), dec(89.5)),
    (7, 12, None, None),  # a reading row with no values
]
BP_SCHEMA = "id long, encounter_id long, systolic_bp decimal(18,6), diastolic_bp decimal(18,6)"

BLOOD_SUGARS = [
    (1, 2, "HbA1c", dec(6.5)),
    (2, 5, "rbs", dec(199.5)),  # in the gap
    (3, 7, "PPBS", dec(180)),
    (4, 8, "fasting", dec(126)),
    (5, 9, "Random", dec(200)),
    (6, 12, "hba1c", dec(8.95)),
]
SUGAR_SCHEMA = "id long, encounter_id long, blood_sugar_type string, blood_sugar_value decimal(18,6)"

SCHEDULED = [
    (1, 101, D(2025, 4, 1), 4),
    (2, 104, D(2026, 11, 20), 5),
    (3, 106, D(2026, 12, 1), 4),
    (4, 101, D(2026, 10, 1), 4),
]
SCHED_SCHEMA = "scheduled_id long, patient_id long, scheduled_date date, org_unit_id long"

CALLS = [
    (1, 101, D(2025, 3, 1), "agreed_to_visit", None, 4),
    (2, 101, D(2025, 3, 20), "removed_from_overdue_list", "moved", 4),
    (3, 104, D(2026, 11, 18), "Removed_from_overdue_list ", " Died", 5),
    (4, 102, D(2025, 3, 5), None, "died", None),
    (5, 103, D(2025, 4, 25), None, None, 4),
    (6, 104, D(2026, 10, 20), "remind_to_call_later", None, 5),
    (7, 106, D(2026, 11, 29), "agreed_to_visit", "other", 4),
]
CALL_SCHEMA = "call_id long, patient_id long, call_date date, result_type string, removed_reason string, org_unit_id long"

APP_USERS = [(1, "admin", True), (2, "nurse.x", False), (3, "viewer", False), (4, "nobody", False), (5, "all", False)]
USER_SCHEMA = "id long, login string, is_admin boolean"
TEAMS = [
    (1, "tk_facility_view_patients_facility_x"),
    (2, "tk_facility_view_aggregated_facility_x"),
    (3, "tk_facility_view_patients_ALL"),
    (4, "tk-facility-view-patients-facility_x"),
    (5, "TK_FACILITY_VIEW_PATIENTS_FACILITY_X"),
    (6, "tk_facility_view_aggregated_nowhere"),
]
TEAM_SCHEMA = "id long, name string"
MEMBERS = [(2, 1), (3, 2), (3, 6), (5, 3), (4, 4), (4, 5)]
MEMBER_SCHEMA = "user_id long, team_id long"
LEVELS = [(1, "Region", "region"), (3, "Old name", "facility"), (9, "By hand", "extra")]
LEVEL_SCHEMA = "level long, display_name string, var_name string"


def write_edge_tables(spark, folder: str, line_list_dir: str | None = None) -> str:
    tables = {
        "org_units": (ORG_UNITS, ORG_SCHEMA),
        "patients": (PATIENTS, PATIENT_SCHEMA),
        "encounters": (ENCOUNTERS, ENC_SCHEMA),
        "blood_pressures": (BLOOD_PRESSURES, BP_SCHEMA),
        "blood_sugars": (BLOOD_SUGARS, SUGAR_SCHEMA),
        "scheduled_visits": (SCHEDULED, SCHED_SCHEMA),
        "call_results": (CALLS, CALL_SCHEMA),
        "app_users": (APP_USERS, USER_SCHEMA),
        "teams": (TEAMS, TEAM_SCHEMA),
        "team_members": (MEMBERS, MEMBER_SCHEMA),
        "hierarchy_levels": (LEVELS, LEVEL_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    if line_list_dir:
        for name in ("line_list", "visit_lists", "sheet_rows"):
            spark.read.parquet(f"{line_list_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder
