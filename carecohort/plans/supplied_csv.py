"""Bulk load of CSV files that others supply: patients, encounters, blood pressures, blood sugars.

Lines are typed strictly, and a line that cannot be read is quarantined with the
reason instead of losing a value. The others apply in the order of their lines,
each to what the line before it left. That fold is written as aggregates whose
parts merge in any order (the least date, the last value given, the last line),
so the lines of one patient, however many, are reduced inside every task before
they meet.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.operators.lookup import lookup_table
from carecohort.operators.numbering import with_serial_ids
from carecohort.plans.csv_load import DEFAULT_SUGAR_TYPE, unit_by_name
from carecohort.plans.hierarchy import ambiguous_org_names
from carecohort.sources.normalised_csv import FILE_ORDER, NULL_TEXT, SCHEMAS
from carecohort.sources.store import TableStore
from carecohort.tables import Tables

log = logging.getLogger(__name__)

COLUMNS = {name: dict(column.split(" ") for column in schema.split(", ")) for name, schema in SCHEMAS.items()}
TYPES = {column: kind for columns in COLUMNS.values() for column, kind in columns.items()}
REQUIRED = ("patient_id", "registration_date", "encounter_date")
STATUSES = ("ALIVE", "DEAD")

TIME = "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
ISO_DATE = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{TIME}$"
MONTH_FIRST = f"^([0-9]{{1,2}})([-/])([0-9]{{1,2}})\\2([0-9]{{4}}){TIME}$"
WHOLE, DECIMAL = r"^[+-]?[0-9]+$", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def typed(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, or NULL where it is not written as one of the allowed forms."""
    if kind == "string":
        return text
    plain = F.trim(text)
    if kind in ("date", "timestamp_ntz"):
        iso = F.when(plain.rlike(ISO_DATE), plain).when(plain.rlike(MONTH_FIRST), F.regexp_replace(plain, MONTH_FIRST, "$4-$1-$3$5"))
        return iso.try_cast("timestamp_ntz").cast(kind)
    return F.when(plain.rlike(WHOLE if kind == "bigint" else DECIMAL), plain.try_cast(kind))


def typed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, typed columns, reason): every line of the known files; ``reason`` is NULL for readable ones.

    Columns that a line's file does not have are NULL, whatever they hold.
    """
    held = {c: F.col("file_name").isin([f for f in FILE_ORDER if c in COLUMNS[f]]) for c in TYPES}
    given = {c: F.when(held[c] & (F.col(c) != NULL_TEXT), F.col(c)) for c in TYPES}
    read = lines.where(F.col("file_name").isin(*FILE_ORDER)).select(
        "file_name", "line_no", *(typed(given[c], kind).alias(c) for c, kind in TYPES.items()),
        *(given[c].isNotNull().alias(f"_{c}") for c in TYPES),
    )
    reasons = [F.when(F.col(f"_{c}") & F.col(c).isNull(), F.lit(f"{c} cannot be read")) for c in TYPES]
    reasons += [F.when(held[c] & ~F.col(f"_{c}"), F.lit(f"{c} is missing")) for c in REQUIRED]
    known = F.coalesce(F.col("patient_status").isin(*STATUSES), F.lit(False))
    reasons.append(F.when((F.col("file_name") == "patients") & ~known, F.lit("patient_status is unknown")))
    return read.withColumn("reason", F.coalesce(*reasons)).drop(*(f"_{c}" for c in TYPES))


def _last(column: str) -> Column:
    """The last value that a line gives."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("line_no")))


def merge_patients(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients after their lines (patient_id, ..., unit_id), applied one after the other."""
    folded = lines.groupBy("patient_id").agg(
        F.min("registration_date").alias("_first"),
        *(_last(c).alias(f"_{c}") for c in ("patient_status", "death_date", "unit_id")),
    )
    now = {
        "patient_status": F.coalesce("_patient_status", "patient_status"),
        "registration_date": F.least("_first", "registration_date"),
        "death_date": F.coalesce("_death_date", "death_date"),
        "org_unit_id": F.coalesce("_unit_id", "org_unit_id"),
    }
    return patients.join(folded, "patient_id", "full").select(*(now.get(c, F.col(c)).alias(c) for c in patients.columns))


def merge_encounters(lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Encounters after their lines: the last line of a visit sets its unit, even to none; new visits get the next ids."""
    visit = ["patient_id", "encounter_date"]
    folded = lines.groupBy(*visit).agg(F.max_by("unit_id", "line_no").alias("_unit"), F.lit(True).alias("_given"))
    unit = F.when(F.col("_given"), F.col("_unit")).otherwise(F.col("org_unit_id")).alias("org_unit_id")
    kept = encounters.join(folded, visit, "left").select("id", *visit, unit)
    new = with_serial_ids(folded.join(encounters, visit, "left_anti"), encounters, *visit)
    return kept.unionByName(new.select("id", *visit, F.col("_unit").alias("org_unit_id")))


def match_readings(lines: DataFrame, encounters: DataFrame, stored: DataFrame, values: list[str], order: list[Column]) -> DataFrame:
    """(encounter_id, values, conflict): the first reading of every visit by ``order``, and whether one is stored already."""
    first = lines.groupBy("patient_id", "encounter_date").agg(F.min(F.struct(*order, F.struct(*values).alias("_values"))).alias("_first"))
    visits = encounters.select(F.col("id").alias("encounter_id"), "patient_id", "encounter_date")
    held = stored.select("encounter_id", F.lit(True).alias("_held")).distinct()
    found = visits.join(first, ["patient_id", "encounter_date"]).join(held, "encounter_id", "left")
    return found.select("encounter_id", "_first._values.*", F.coalesce("_held", F.lit(False)).alias("conflict"))


def _nulls_last(column: str) -> list[Column]:
    return [F.col(column).isNull().alias(f"_{column}_null"), F.col(column).alias(f"_{column}")]


def load_supplied_csvs(t: Tables, store: TableStore) -> DataFrame:
    """Apply the lines of ``csv_lines`` to the stored tables; every visit, and every patient without one, afterwards.

    Writes the four tables, the lines that could not be read (``rejected_lines``),
    readings whose visit already has one (``reading_conflicts``) and unit names
    that several units share (``ambiguous_unit_names``) to ``store``. A missing
    file is a warning and leaves its table as it is.
    """
    store.write("supplied_lines", typed_lines(t.csv_lines))
    every = store.read("supplied_lines")
    there = {r["file_name"] for r in every.select("file_name").distinct().collect()}
    for name in FILE_ORDER:
        if name not in there:
            log.warning("the supplied files lack %s; that table stays as it is", name)
    store.write("rejected_lines", every.where("reason is not null").select("file_name", "line_no", "reason"))
    store.write("ambiguous_unit_names", ambiguous_org_names(t))

    units = lookup_table(unit_by_name(t.org_units))
    lines = lambda name: every.where(F.col("reason").isNull() & (F.col("file_name") == name))
    store.write("patients", merge_patients(lines("patients").join(units, "facility", "left"), t.patients))
    store.write("encounters", merge_encounters(lines("encounters").join(units, "facility", "left"), t.encounters))
    encounters = store.read("encounters")

    pressures = lines("blood_pressures").where("systolic_bp is not null or diastolic_bp is not null")
    sugars = lines("blood_sugars").where("blood_sugar_value is not null")
    found = {
        "blood_pressures": match_readings(
            pressures, encounters, t.blood_pressures, ["systolic_bp", "diastolic_bp"],
            _nulls_last("systolic_bp") + _nulls_last("diastolic_bp"),
        ),
        "blood_sugars": match_readings(
            sugars, encounters, t.blood_sugars, ["blood_sugar_type", "blood_sugar_value"],
            [F.col("blood_sugar_value").alias("_value"), *_nulls_last("blood_sugar_type")],
        ).fillna(DEFAULT_SUGAR_TYPE, ["blood_sugar_type"]),
    }
    for name, readings in found.items():
        store.write(f"supplied_{name}", readings)
        readings, stored = store.read(f"supplied_{name}"), t.get(name)
        new = with_serial_ids(readings.where("not conflict").drop("conflict"), stored, "encounter_id")
        store.write(name, stored.select(new.columns).unionByName(new))
    conflicts = [store.read(f"supplied_{n}").where("conflict").select(F.lit(n).alias("file_name"), "encounter_id") for n in found]
    store.write("reading_conflicts", conflicts[0].unionByName(conflicts[1]))
    return visits_after_load(store)


def visits_after_load(store: TableStore) -> DataFrame:
    """Every stored encounter with its patient and readings, and every patient without an encounter."""
    patients = store.read("patients").select(
        "patient_id", "patient_status", "registration_date", "death_date", F.col("org_unit_id").alias("patient_unit_id")
    )
    visits = store.read("encounters").select("id", "patient_id", "encounter_date", F.col("org_unit_id").alias("encounter_unit_id"))
    for name in ("blood_pressures", "blood_sugars"):
        readings = store.read(name).drop("id")
        visits = visits.join(readings, visits["id"] == readings["encounter_id"], "left").drop("encounter_id")
    return visits.drop("id").join(patients, "patient_id", "full").select(
        "patient_id", "patient_status", "registration_date", "death_date", "patient_unit_id", "encounter_date", "encounter_unit_id",
        "systolic_bp", "diastolic_bp", "blood_sugar_type", "blood_sugar_value",
    )
