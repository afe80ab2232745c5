"""Session settings, reporting date and output locations.

Every indicator is computed for an explicit as-of date, never the wall clock, so
a job run twice gives the same rows. A job that is only given a session and a
table folder takes the date from the session setting ``carecohort.as_of``
(ISO ``yyyy-MM-dd``) or else :data:`DEFAULT_AS_OF`.

Jobs that write tables put them below one root folder. It is taken from
``carecohort.output_dir`` if set, else from ``spark.checkpoint.dir`` (a folder
every executor can reach on a cluster), else from ``spark.sql.warehouse.dir``.
Each run writes into a fresh sub-folder, so a run never removes data it did not
write itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

#: Reporting date used when neither the caller nor the session names one.
DEFAULT_AS_OF = dt.date(2026, 12, 15)

AS_OF_CONF = "carecohort.as_of"
OUTPUT_DIR_CONF = "carecohort.output_dir"


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The reporting date: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of.strip()[:10])
    return as_of


def output_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write their tables."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/carecohort/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one below the output root if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/carecohort/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def build_session(master: str | None = None, app_name: str = "carecohort", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no web UI).

    On a cluster, pass no master and let spark-submit decide; size
    ``spark.sql.shuffle.partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
