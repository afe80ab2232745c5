"""The set of tables a job reads, loaded lazily from a folder of Parquet files.

``load_tables(spark, folder)`` reads ``<folder>/<name>.parquet`` on first use of
``t.<name>``; nothing is scanned until an action runs, and Catalyst prunes the
columns and pushes the filters of each job into the scan. Tests and callers can
also build a :class:`Tables` from DataFrames they already hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLINICAL_TABLES = (
    "org_units",
    "patients",
    "encounters",
    "blood_pressures",
    "blood_sugars",
    "scheduled_visits",
    "call_results",
)
ACCESS_TABLES = ("app_users", "teams", "team_members")
RAW_TABLES = ("line_list", "visit_lists", "sheet_rows", "csv_lines")
ALL_TABLES = CLINICAL_TABLES + ACCESS_TABLES + RAW_TABLES + ("hierarchy_levels",)


class Tables:
    """Named DataFrames; missing ones are read from ``folder`` when first used."""

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames)
        #: intermediate results several jobs share (e.g. staged patient-month
        #: events); jobs use an entry when present instead of recomputing it
        self.derived: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given and no folder is set")
            frame = read_parquet(self.spark, f"{self.folder}/{name}.parquet")
            self._frames[name] = frame
        return frame

    def has(self, name: str) -> bool:
        """Whether the table was given or its file exists."""
        if name in self._frames:
            return True
        if self.folder is None:
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}.parquet")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, e.g. after a merge."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, **merged)

    def with_derived(self, **frames: DataFrame) -> "Tables":
        """A copy that reuses the given intermediate results."""
        out = Tables(self.spark, self.folder, **self._frames)
        out.derived = {**self.derived, **frames}
        return out


_READS: dict[tuple[int, str], tuple[tuple, DataFrame]] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    if st.isDirectory():
        return tuple(sorted((str(c.getPath().getName()), c.getModificationTime(), c.getLen()) for c in fs.listStatus(p)))
    return ((st.getModificationTime(), st.getLen()),)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, reusing the DataFrame of an earlier read in the
    same session while the files' modification times and sizes are unchanged
    (saves re-reading footers to infer the schema on every job)."""
    key = (id(spark), path)
    try:
        stamp = _fingerprint(spark, path)
    except Exception:
        return spark.read.parquet(path)
    hit = _READS.get(key)
    if hit is not None and hit[0] == stamp and hit[1].sparkSession is spark:
        return hit[1]
    frame = spark.read.parquet(path)
    _READS[key] = (stamp, frame)
    return frame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables read lazily from ``folder``."""
    return Tables(spark, folder)
