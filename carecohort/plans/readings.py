"""Per-reading and per-encounter classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.readings import bp_below, bp_status, sugar_status
from carecohort.functions.text import is_contactable, phone_digits
from carecohort.operators.encounters import dm_relevant, encounter_readings, htn_relevant
from carecohort.tables import Tables

ENCOUNTER_COLUMNS = ("id", "patient_id", "encounter_date", "has_bp", "has_sugar")


def reading_bp_status(t: Tables) -> DataFrame:
    """Every blood pressure: control status at 140/90 and whether below 130/80."""
    bp = t.blood_pressures
    return bp.select(
        "encounter_id",
        bp_status("systolic_bp", "diastolic_bp").alias("status"),
        bp_below("systolic_bp", "diastolic_bp", 130, 80).alias("below_130_80"),
    )


def reading_sugar_status(t: Tables) -> DataFrame:
    """Every blood sugar: 'controlled', 'moderate', 'high' or NULL by its test type."""
    return t.blood_sugars.select("encounter_id", sugar_status("blood_sugar_type", "blood_sugar_value").alias("status"))


def htn_relevant_encounters(t: Tables) -> DataFrame:
    """Encounters with a blood pressure, or with no reading at all."""
    return htn_relevant(encounter_readings(t, with_values=False)).select(*ENCOUNTER_COLUMNS)


def dm_relevant_encounters(t: Tables) -> DataFrame:
    """Encounters with a blood sugar, or with no reading at all."""
    return dm_relevant(encounter_readings(t, with_values=False)).select(*ENCOUNTER_COLUMNS)


def contactable_patients(t: Tables) -> DataFrame:
    """Whether each patient can be phoned (at least eight digits)."""
    return t.patients.select(
        "patient_id",
        phone_digits("phone_number").alias("phone_digits"),
        is_contactable("phone_number").alias("contactable"),
    )
