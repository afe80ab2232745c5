"""Episodes of uncontrolled blood pressure, kept current as line lists arrive.

The stream keeps, per patient and visit, the reading that the last row in file
order wrote. This state is keyed by visit, so an id that many rows share spreads
over all tasks, and it lasts, since an upload of any age may correct a visit.
What a micro-batch changes is merged into a table of readings stored in patient
buckets, and the episodes of the touched buckets are worked out anew, so late
readings add, split and join episodes. Neither the state nor the merge depends on
how uploads are grouped, and a batch replayed after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carecohort.plans.episodes import uncontrolled_episodes
from carecohort.plans.ingest import BUCKET_COL, bucket_count, encounter_writes, patient_bucket, stage_rows, stored_readings
from carecohort.sources.store import TableStore
from carecohort.streaming.line_list_stream import arriving_line_lists
from carecohort.tables import Tables

READINGS = "readings"
EPISODES = "uncontrolled_episodes"
VISIT = ["patient_id", "encounter_date"]


def _write(store: TableStore, name: str, rows: DataFrame, buckets: list[int]) -> None:
    bucket = patient_bucket("patient_id", bucket_count(store.spark))
    store.write_buckets(name, rows.withColumn(BUCKET_COL, bucket), BUCKET_COL, buckets)


def merge_changes(store: TableStore, changed: DataFrame) -> None:
    """Put changed readings in place of the stored ones and renew the episodes of their patient buckets."""
    store.write("changed_readings", changed)  # the batch is worked out once
    changed = store.read("changed_readings")
    # at most the bucket count, so a small list on the driver
    touched = sorted(r[0] for r in changed.select(patient_bucket("patient_id", bucket_count(store.spark))).distinct().collect())
    if touched:
        others = store.read_buckets(READINGS, touched).join(changed.select(VISIT), VISIT, "left_anti")
        _write(store, READINGS, changed.unionByName(others), touched)
        _write(store, EPISODES, uncontrolled_episodes(store.read_buckets(READINGS, touched)), touched)


def start_episode_stream(
    spark: SparkSession, upload_dir: str, base: Tables, store_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Bring the episodes in ``store_root`` up to date with the line lists in ``upload_dir``, on top of the readings of ``base``."""
    store = TableStore(spark, store_root)
    if not store.exists(EPISODES):
        stored = stored_readings(base.blood_pressures, base.encounters, ("systolic_bp", "diastolic_bp"))
        _write(store, READINGS, stored, list(range(bucket_count(spark))))
        _write(store, EPISODES, uncontrolled_episodes(store.read(READINGS)), [])
    rows = stage_rows(arriving_line_lists(spark, upload_dir, max_files_per_trigger))
    latest = encounter_writes(rows).where("writes_bp").groupBy(*VISIT).agg(F.max(F.struct("ord", "systolic", "diastolic")).alias("last"))
    readings = latest.select(*VISIT, F.col("last.systolic").alias("systolic_bp"), F.col("last.diastolic").alias("diastolic_bp"))
    return (
        readings.writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: merge_changes(store, changed))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
