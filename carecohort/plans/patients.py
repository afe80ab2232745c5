"""Patient table maintenance: death notifications from follow-up calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.text import is_death_call
from carecohort.tables import Tables


def apply_death_calls(patients: DataFrame, calls: DataFrame) -> DataFrame:
    """Patients with ``patient_status`` 'ALIVE' (exactly) and a call that removed
    them from the overdue list because they died become 'DEAD'; their death
    date is kept if known, else set to the earliest such call. Other patients
    are unchanged; applying it twice gives the same table."""
    deaths = calls.filter(is_death_call("result_type", "removed_reason")).groupBy("patient_id").agg(
        F.min("call_date").alias("_death_call")
    )
    j = patients.join(deaths, "patient_id", "left")
    hit = (F.col("patient_status") == "ALIVE") & F.col("_death_call").isNotNull()
    cols = []
    for c in patients.columns:
        if c == "patient_status":
            cols.append(F.when(hit, F.lit("DEAD")).otherwise(F.col(c)).alias(c))
        elif c == "death_date":
            cols.append(F.when(hit, F.coalesce(F.col(c), F.col("_death_call"))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def apply_death_calls_view(t: Tables) -> DataFrame:
    return apply_death_calls(t.patients, t.call_results).select("patient_id", "patient_status", "death_date")
