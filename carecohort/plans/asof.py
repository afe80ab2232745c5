"""Latest values as of each reference month, per patient (no age limit).

These are the patient-month building blocks behind the monthly views, exposed
on their own for drill-down and for checking: the latest blood pressure, sugar
and visit months at or before each spine month, the latest scheduled visit
strictly before it, and the full patient-month snapshot since registration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import index_of_date, month_index, month_of_index
from carecohort.operators.carry import carry_forward, stamp
from carecohort.operators.encounters import patient_month_events
from carecohort.operators.spine import spine_indexes
from carecohort.plans.monthly import EVENT_KINDS, patient_base
from carecohort.tables import Tables


def _in_spine(df: DataFrame, t: Tables, as_of: dt.date) -> DataFrame:
    """Keep months of the spine. The spine holds one row per calendar month of
    the reporting span, a size bound of 12 per year, so it is broadcast."""
    return df.join(F.broadcast(spine_indexes(t.patients, as_of)), "ref_idx")


def _carry_kind(t: Tables, as_of: dt.date, kind: str) -> DataFrame:
    ev = patient_month_events(t).filter(F.col(kind).isNotNull()).select("patient_id", "ev_idx", kind)
    out = carry_forward(ev, "patient_id", "ev_idx", [kind], index_of_date(as_of))
    return _in_spine(out, t, as_of)


def latest_bp_asof(t: Tables, as_of: dt.date) -> DataFrame:
    """Per patient and spine month: the latest BP encounter at or before it and its values."""
    out = _carry_kind(t, as_of, "bp")
    return out.select(
        "patient_id",
        month_of_index("ref_idx").alias("ref_month"),
        F.col("bp.ts").alias("latest_bp_date"),
        F.col("bp.sys").alias("systolic_bp"),
        F.col("bp.dia").alias("diastolic_bp"),
    )


def latest_sugar_asof(t: Tables, as_of: dt.date) -> DataFrame:
    """Per patient and spine month: the latest sugar encounter at or before it and its reading."""
    out = _carry_kind(t, as_of, "sugar")
    return out.select(
        "patient_id",
        month_of_index("ref_idx").alias("ref_month"),
        F.col("sugar.ts").alias("latest_sugar_date"),
        F.col("sugar.type").alias("blood_sugar_type"),
        F.col("sugar.value").alias("blood_sugar_value"),
    )


def latest_visit_asof(t: Tables, as_of: dt.date) -> DataFrame:
    """Per patient and spine month: months of the latest visit, hypertension- and diabetes-relevant visit."""
    ev = patient_month_events(t).select("patient_id", "ev_idx", "visit", "htn", "dm")
    out = _in_spine(carry_forward(ev, "patient_id", "ev_idx", ["visit", "htn", "dm"], index_of_date(as_of)), t, as_of)
    return out.select(
        "patient_id",
        month_of_index("ref_idx").alias("ref_month"),
        month_of_index("visit.at").alias("last_visit_month"),
        month_of_index("htn.at").alias("last_htn_month"),
        month_of_index("dm.at").alias("last_dm_month"),
    )


def latest_scheduled_asof(t: Tables, as_of: dt.date) -> DataFrame:
    """Per patient and spine month: the latest scheduled date strictly before its first day."""
    # a date counts from the month after its own
    eff = month_index("scheduled_date") + 1
    ev = t.scheduled_visits.groupBy("patient_id", eff.alias("ev_idx")).agg(F.max("scheduled_date").alias("_d"))
    ev = ev.select("patient_id", "ev_idx", stamp(F.col("ev_idx"), d=F.col("_d")).alias("sched"))
    out = _in_spine(carry_forward(ev, "patient_id", "ev_idx", ["sched"], index_of_date(as_of)), t, as_of)
    return out.select("patient_id", month_of_index("ref_idx").alias("ref_month"), F.col("sched.d").alias("latest_scheduled_date"))


def patient_month_snapshot(t: Tables, as_of: dt.date) -> DataFrame:
    """One row per patient and spine month from registration on, with the latest
    visit, hypertension, diabetes, blood-pressure and sugar values (no age limit).

    A registration row with no values joins the events, so the carry emits every
    month from registration without a (patient x calendar) join.
    """
    p = patient_base(t).select("patient_id", "org_unit_id", "patient_status", "reg_idx")
    ev = patient_month_events(t).join(p.select("patient_id"), "patient_id", "left_semi")
    nulls = {k: F.lit(None).cast(ev.schema[k].dataType) for k in EVENT_KINDS}
    regs = p.select("patient_id", F.col("reg_idx").alias("ev_idx"), *[v.alias(k) for k, v in nulls.items()])
    merged = ev.unionByName(regs).groupBy("patient_id", "ev_idx").agg(*[F.max(k).alias(k) for k in EVENT_KINDS])
    joined = merged.join(p, "patient_id")
    out = carry_forward(
        joined,
        "patient_id",
        "ev_idx",
        list(EVENT_KINDS),
        index_of_date(as_of),
        first_idx=F.col("reg_idx"),
        keep=["org_unit_id", "patient_status"],
    )
    return out.select(
        "patient_id",
        month_of_index("ref_idx").alias("ref_month"),
        "org_unit_id",
        "patient_status",
        month_of_index("visit.at").alias("last_visit_month"),
        month_of_index("htn.at").alias("last_htn_month"),
        month_of_index("dm.at").alias("last_dm_month"),
        month_of_index("bp.at").alias("last_bp_month"),
        F.col("bp.sys").alias("systolic_bp"),
        F.col("bp.dia").alias("diastolic_bp"),
        month_of_index("sugar.at").alias("last_sugar_month"),
        F.col("sugar.type").alias("blood_sugar_type"),
        F.col("sugar.value").alias("blood_sugar_value"),
    )
