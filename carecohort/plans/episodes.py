"""Episodes of uncontrolled blood pressure: runs of uncontrolled readings that no controlled one interrupts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.readings import bp_status


def uncontrolled_episodes(readings: DataFrame) -> DataFrame:
    """One row per episode from readings with one row per (patient_id, encounter_date).

    Each controlled reading closes a stretch of readings, itself included; an
    episode is a stretch with an uncontrolled reading. Readings without a status
    belong to none. Stretches are numbered by a running count, so a patient's
    readings stream through their task and are never held together.
    """
    judged = readings.withColumn("status", bp_status("systolic_bp", "diastolic_bp")).where("status is not null")
    controlled, uncontrolled = F.col("status") == "controlled", F.col("status") == "uncontrolled"
    earlier = Window.partitionBy("patient_id").orderBy("encounter_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretch = F.count_if(controlled).over(earlier) - controlled.cast("long")
    of_uncontrolled = lambda c: F.when(uncontrolled, F.col(c))
    return (
        judged.withColumn("stretch", stretch)
        .groupBy("patient_id", "stretch")
        .agg(
            F.min(of_uncontrolled("encounter_date")).alias("episode_start"),
            F.max(of_uncontrolled("encounter_date")).alias("last_uncontrolled"),
            F.count(of_uncontrolled("encounter_date")).alias("readings"),
            F.max(of_uncontrolled("systolic_bp")).alias("highest_systolic"),
            F.min(F.when(controlled, F.col("encounter_date"))).alias("controlled_on"),
        )
        .where("readings > 0")
        .drop("stretch")
    )
