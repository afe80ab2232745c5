"""Taking back the line lists uploaded in a period.

Later uploads may have overwritten what the withdrawn ones wrote, and withdrawn
ones what was there before, so nothing is undone step by step: the tables from
before any upload take all other uploads again, in order. What changed is worked
out for the patients of the withdrawn rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.operators.lookup import lookup_table
from carecohort.plans.ingest import (
    encounter_writes,
    merge_blood_pressures,
    merge_blood_sugars,
    merge_encounters,
    org_unit_paths,
    run_ingest,
    stage_rows,
)
from carecohort.plans.publish import only_patients
from carecohort.sources.line_list import as_line_list
from carecohort.sources.store import TableStore
from carecohort.tables import Tables

VISIT = ["patient_id", "encounter_date"]
SHOWN = ("org_path", "systolic_bp", "diastolic_bp", "blood_sugar_type", "blood_sugar_value")


def visits_after(t: Tables, rows: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Every visit with its unit path and readings after staged rows are applied to ``t``."""
    writes = encounter_writes(rows)
    return (
        merge_encounters(writes, t.encounters, unit_paths)
        .join(merge_blood_pressures(writes, t.blood_pressures, t.encounters), VISIT, "left")
        .join(merge_blood_sugars(writes, t.blood_sugars, t.encounters), VISIT, "left")
        .select(*VISIT, F.struct(*SHOWN).alias("shown"))
    )


def withdraw_uploads(t: Tables, start: dt.date, end: dt.date, store: TableStore) -> DataFrame:
    """Write the tables as if no line list had been uploaded from ``start`` until before ``end``; the visits that differ.

    ``t`` holds the tables from before any upload and all line lists. ``store``
    must be new; it receives the clinical and unit tables and the quarantine and
    audit rows of the remaining uploads. Withdrawing a period again changes nothing.
    """
    withdrawn = F.coalesce((F.col("uploaded_at") >= F.lit(start)) & (F.col("uploaded_at") < F.lit(end)), F.lit(False))
    uploaded = as_line_list(t.line_list)
    run_ingest(t, uploaded.where(~withdrawn), store)

    # written once, since every comparison below reads them again
    store.write("withdrawn_rows", stage_rows(uploaded.where(withdrawn)))
    taken = store.read("withdrawn_rows")
    patients = lookup_table(taken.select("patient_id").distinct())
    rows = store.read("staged_rows").join(patients, "patient_id", "left_semi")
    own, unit_paths = only_patients(t, patients), lookup_table(org_unit_paths(t.org_units))
    was = visits_after(own, rows.unionByName(taken), unit_paths).withColumnRenamed("shown", "was")
    both = was.join(visits_after(own, rows, unit_paths), VISIT, "left")
    change = F.when(F.col("shown").isNull(), "removed").when(~F.col("was").eqNullSafe(F.col("shown")), "changed")
    return both.select(*VISIT, change.alias("change"), "shown.*").where("change is not null")
