"""Shared building blocks of the monthly indicator views.

Every monthly view reports per (reference month, organisation unit of the
patient). Counts of patients *without* a recent event (totals, cumulative,
lost to follow-up) come from running counts per unit; counts that need a recent
event come from one capped carry-forward over patient-months. The two parts are
unioned and summed in a single aggregation, so each view costs one map-side
combined shuffle on (month, unit) after the per-patient work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import index_of_date, month_index, month_of_index
from carecohort.operators.carry import carry_forward
from carecohort.operators.encounters import patient_month_events
from carecohort.operators.spine import spine_indexes
from carecohort.tables import Tables

#: A value 12 or more months old behaves like no value in every monthly measure.
HORIZON_MONTHS = 12

EVENT_KINDS = ("visit", "htn", "dm", "bp", "sugar")


def patient_base(t: Tables) -> DataFrame:
    """Patient attributes used by the monthly views, with month indexes."""
    p = t.patients
    reg = F.col("registration_date")
    reg_idx = month_index(reg)
    on_first = reg == F.trunc(F.to_date(reg), "MM").cast("timestamp_ntz")
    return p.select(
        "patient_id",
        "org_unit_id",
        "patient_status",
        reg.alias("registration_date"),
        reg_idx.alias("reg_idx"),
        # first month whose day-1 midnight is at or after the registration timestamp
        F.when(on_first, reg_idx).otherwise(reg_idx + 1).alias("reg_day_idx"),
        month_index("death_date").alias("death_idx"),
        "death_date",
        "phone_number",
        (F.lower("patient_status") != "dead").alias("alive"),
    )


def carried_months(t: Tables, patients: DataFrame, as_of: dt.date, horizon: int | None = HORIZON_MONTHS) -> DataFrame:
    """Patient-months from registration on that have an event within ``horizon``
    months, with the latest value of each event kind (NULL when older).

    ``patients`` is a (filtered) :func:`patient_base`; its columns are kept.
    The join to patients happens before the explode, on the compacted events,
    and the window reuses the join's partitioning by patient.
    """
    ev = patient_month_events(t)
    keep = [c for c in patients.columns if c != "patient_id"]
    joined = ev.join(patients, "patient_id")
    return carry_forward(
        joined,
        key="patient_id",
        idx="ev_idx",
        carried=list(EVENT_KINDS),
        last_idx=index_of_date(as_of),
        first_idx=F.col("reg_idx"),
        horizon=horizon,
        keep=keep,
    )


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def combine(
    parts: list[DataFrame],
    measures: Mapping[str, Column],
    unit: str = "org_unit_id",
) -> DataFrame:
    """Union per-(unit, ref_idx) contributions and aggregate them once.

    Each part must carry ``unit``, ``ref_idx``, a ``_grid`` flag (1 on rows that
    define which (month, unit) pairs exist) and the inputs of ``measures``.
    Only pairs with a grid row are returned.
    """
    cols = None
    for p in parts:
        cols = list(p.columns) if cols is None else cols
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=True)
    agg = unioned.groupBy(unit, "ref_idx").agg(F.max("_grid").alias("_grid"), *[v.alias(k) for k, v in measures.items()])
    return agg.filter(F.col("_grid") == 1).drop("_grid")


def with_empty_months(
    result: DataFrame,
    t: Tables,
    as_of: dt.date,
    defaults: Mapping[str, Column],
    grid: DataFrame,
    unit: str = "org_unit_id",
) -> DataFrame:
    """Add one (month, NULL unit) row with ``defaults`` for each spine month
    that has no row at all, then turn month indexes into dates.

    ``grid`` holds the (unit, ref_idx) pairs that have a row (the running
    counts, computed from patients alone), so finding the empty months never
    recomputes the event side of the view.
    """
    spine = spine_indexes(t.patients, as_of)
    present = grid.select("ref_idx").distinct()
    empty = spine.join(present, "ref_idx", "left_anti").select(
        "ref_idx", F.lit(None).cast("bigint").alias(unit), *[v.alias(k) for k, v in defaults.items()]
    )
    merged = result.unionByName(empty.select(*result.columns))
    return merged.select(month_of_index("ref_idx").alias("ref_month"), *[c for c in result.columns if c != "ref_idx"])
