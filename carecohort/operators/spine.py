"""The calendar of reference months over which monthly indicators are reported.

The spine runs from the month of the earliest registration of any patient (dead
ones included) to the month of the as-of date, and is empty when that start is
later. It is derived with one global aggregate and ``sequence``; the only row
that meets on one task is the one-row min/max, never patient data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import index_of_date, month_index, month_of_index


def spine_bounds(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """One row ``(start_idx, end_idx)`` of month indexes; start is NULL without patients."""
    end = index_of_date(as_of)
    return patients.agg(F.min(month_index("registration_date")).alias("start_idx")).select(
        "start_idx", F.lit(end).alias("end_idx")
    )


def spine_indexes(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Spine as month indexes: one row ``ref_idx`` per month."""
    b = spine_bounds(patients, as_of)
    seq = F.when(F.col("start_idx") <= F.col("end_idx"), F.sequence("start_idx", "end_idx"))
    return b.select(F.explode(seq).alias("ref_idx"))


def month_spine(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Spine as dates: one row ``ref_month`` per first-of-month."""
    return spine_indexes(patients, as_of).select(month_of_index("ref_idx").alias("ref_month"))
