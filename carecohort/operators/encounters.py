"""Encounters with their readings, and their compaction to patient-months.

A blood-pressure or blood-sugar row marks its encounter even when its values
are NULL. An encounter is hypertension-relevant when it has a blood pressure or
no reading at all, and diabetes-relevant when it has a sugar or no reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import month_index
from carecohort.operators.carry import stamp
from carecohort.tables import Tables


def bp_per_encounter(blood_pressures: DataFrame) -> DataFrame:
    """One row per encounter with a blood pressure: the maximum of each value."""
    return blood_pressures.groupBy("encounter_id").agg(
        F.max("systolic_bp").alias("systolic_bp"), F.max("diastolic_bp").alias("diastolic_bp")
    )


def sugar_per_encounter(blood_sugars: DataFrame) -> DataFrame:
    """One row per encounter with a sugar; several rows keep the highest (value, type)."""
    best = F.max(F.struct("blood_sugar_value", "blood_sugar_type"))
    return blood_sugars.groupBy("encounter_id").agg(best.alias("_s")).select(
        "encounter_id", F.col("_s.blood_sugar_type").alias("blood_sugar_type"), F.col("_s.blood_sugar_value").alias("blood_sugar_value")
    )


def encounter_readings(t: Tables, with_values: bool = True) -> DataFrame:
    """Every encounter with ``has_bp``, ``has_sugar`` and (optionally) the reading values.

    Readings are reduced to one row per encounter before the join, so the join
    is one-to-one on the encounter id (a hash-partitioned equi-join).
    """
    enc = t.encounters.select("id", "patient_id", "encounter_date", "org_unit_id")
    if with_values:
        bp = bp_per_encounter(t.blood_pressures).withColumn("_bp", F.lit(True))
        sg = sugar_per_encounter(t.blood_sugars).withColumn("_sg", F.lit(True))
    else:
        bp = t.blood_pressures.select("encounter_id").distinct().withColumn("_bp", F.lit(True))
        sg = t.blood_sugars.select("encounter_id").distinct().withColumn("_sg", F.lit(True))
    bp = bp.withColumnRenamed("encounter_id", "_bp_id")
    sg = sg.withColumnRenamed("encounter_id", "_sg_id")
    out = enc.join(bp, enc.id == bp._bp_id, "left").join(sg, enc.id == sg._sg_id, "left")
    out = out.withColumn("has_bp", F.coalesce("_bp", F.lit(False))).withColumn(
        "has_sugar", F.coalesce("_sg", F.lit(False))
    )
    return out.drop("_bp", "_sg", "_bp_id", "_sg_id")


def htn_relevant(df: DataFrame) -> DataFrame:
    """Encounters with a blood pressure or with no reading (sugar-only ones excluded)."""
    return df.filter(F.col("has_bp") | ~F.col("has_sugar"))


def dm_relevant(df: DataFrame) -> DataFrame:
    """Encounters with a sugar or with no reading (BP-only ones excluded)."""
    return df.filter(F.col("has_sugar") | ~F.col("has_bp"))


PATIENT_MONTH_EVENTS = "patient_month_events"


def patient_month_events(t: Tables) -> DataFrame:
    """One row per (patient_id, month) with an encounter, holding the month's
    latest value of each kind as a carried struct (see :mod:`carry`):

    * ``visit``: latest encounter (``at``, ``ts``)
    * ``htn`` / ``dm``: latest hypertension- / diabetes-relevant encounter
    * ``bp``: latest encounter with a blood pressure and the maximum of each
      value over the rows at that timestamp (``sys``, ``dia``)
    * ``sugar``: latest encounter with a sugar and its (``type``, ``value``)

    The aggregation is map-side combined, so a patient with very many
    encounters is reduced to one row per month before any shuffle by patient.
    A staged copy in ``t.derived["patient_month_events"]`` is used when present.
    """
    staged = t.derived.get(PATIENT_MONTH_EVENTS)
    if staged is not None:
        return staged
    r = encounter_readings(t)
    mi = month_index("encounter_date")
    ts = F.col("encounter_date")
    htn_rel = F.col("has_bp") | ~F.col("has_sugar")
    dm_rel = F.col("has_sugar") | ~F.col("has_bp")
    agg = r.groupBy("patient_id", mi.alias("ev_idx")).agg(
        F.max(ts).alias("_visit"),
        F.max(F.when(htn_rel, ts)).alias("_htn"),
        F.max(F.when(dm_rel, ts)).alias("_dm"),
        F.max(F.when(F.col("has_bp"), F.struct(ts.alias("ts"), F.col("systolic_bp").alias("v")))).alias("_sys"),
        F.max(F.when(F.col("has_bp"), F.struct(ts.alias("ts"), F.col("diastolic_bp").alias("v")))).alias("_dia"),
        F.max(
            F.when(
                F.col("has_sugar"),
                F.struct(ts.alias("ts"), F.col("blood_sugar_value").alias("v"), F.col("blood_sugar_type").alias("t")),
            )
        ).alias("_sug"),
    )
    at = F.col("ev_idx")
    return agg.select(
        "patient_id",
        "ev_idx",
        stamp(at, ts=F.col("_visit")).alias("visit"),
        F.when(F.col("_htn").isNotNull(), stamp(at, ts=F.col("_htn"))).alias("htn"),
        F.when(F.col("_dm").isNotNull(), stamp(at, ts=F.col("_dm"))).alias("dm"),
        F.when(
            F.col("_sys").isNotNull(),
            stamp(at, ts=F.col("_sys.ts"), sys=F.col("_sys.v"), dia=F.col("_dia.v")),
        ).alias("bp"),
        F.when(
            F.col("_sug").isNotNull(),
            stamp(at, ts=F.col("_sug.ts"), type=F.col("_sug.t"), value=F.col("_sug.v")),
        ).alias("sugar"),
    )
