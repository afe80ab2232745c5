"""Publishing indicator tables for dashboards, and refreshing them incrementally.

A publication is a folder holding every monthly view partitioned by
``ref_month`` and the two patient-level views partitioned by a patient bucket.
It becomes visible only when its ``_PUBLISHED`` marker is written, after all
views are committed, so a new publication replaces the previous one atomically
for readers (who take the latest marked folder).

Every monthly view is a sum over patients. A publication keeps these sums, so a
refresh needs only the patients that new line-list deliveries touch: it takes off
what they contributed before, adds what they contribute now, and never reads the
events of anyone else (:func:`changed_sums`). It then rewrites the month
partitions that can change (:func:`affected_months`) and the patient buckets of
the touched patients. Deliveries already applied are recorded, so a refresh with
nothing new changes nothing and a stopped refresh can be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.functions.dates import index_of_date, month_index, month_of_index
from carecohort.operators.encounters import PATIENT_MONTH_EVENTS, patient_month_events
from carecohort.operators.lookup import lookup_table
from carecohort.operators.spine import spine_indexes
from carecohort.plans import cohort, dm, htn, overdue
from carecohort.plans.ingest import CLINICAL_ORDER, encounter_writes, materialize_all, run_ingest, stage_rows
from carecohort.sources.line_list import as_line_list
from carecohort.sources.store import TableStore
from carecohort.tables import Tables

MONTHLY_VIEWS = (
    "patients_registered",
    "patients_under_care",
    "patients_category",
    "overdue_start_of_month",
    "overdue_patients_called",
    "overdue_returned_to_care",
    "blood_sugar_controlled",
    "blood_sugar_severity",
    "blood_sugar_missed_visits",
    "dm_patients_under_care",
    "dm_bp_control",
)
PATIENT_VIEWS = ("overdue_patients", "cohort_patient_details")
PATIENT_BUCKETS = 64
#: views written at the same time (independent Spark jobs)
WRITERS = 4
MARKER = "_PUBLISHED"


def patient_bucket(col: str = "patient_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(PATIENT_BUCKETS)).cast("int")


#: What publications sum over patients: how, and the column that is positive where a (unit, month) has a row.
SUMS = {
    "registered": (htn.registered_sums, "active"),
    "under_care": (htn.under_care_sums, "_total"),
    "category": (htn.category_sums, "_total"),
    "diabetes": (dm.measure_sums, "_members"),
    "diabetes_under_care": (dm.under_care_sums, "_total"),
    "overdue": (overdue.overdue_start_of_month, "overdue_on_first"),
    "called": (lambda t, as_of: overdue.overdue_patients_called(t), "overdue_patients_called"),
    "returned": (lambda t, as_of: overdue.overdue_returned_to_care(t), "overdue_returned_to_care"),
}
SUMS_FOLDER = "_sums"


def with_sorted_patients(t: Tables) -> Tables:
    """``t`` with patients that are joined by sorting. Views are written at the same time, so
    a broadcast of all patients for each of them would fill the driver's memory."""
    return t.replace(patients=t.patients.hint("merge")).with_derived(**t.derived)


def compute_sums(t: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    t = with_sorted_patients(t)
    return {name: build(t, as_of) for name, (build, _) in SUMS.items()}


def changed_sums(sums: dict[str, DataFrame], before: Tables, after: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """``sums`` without what the patients of ``before`` contributed and with what those of ``after`` do."""
    old, new, out = compute_sums(before, as_of), compute_sums(after, as_of), {}
    for name, (_, present) in SUMS.items():
        keys = [c for c in ("ref_idx", "ref_month", "org_unit_id") if c in sums[name].columns]
        counts = [c for c in sums[name].columns if c not in keys]
        parts = sums[name].unionByName(new[name]).unionByName(old[name].select(*keys, *((-F.col(c)).alias(c) for c in counts)))
        out[name] = parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts)).where(F.col(present) > 0)
    return out


def monthly_views(t: Tables, as_of: dt.date, sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every monthly view from its sums; of ``t`` only the patients are read, for the calendar."""
    measures = dm.dm_measures(t, as_of, sums["diabetes"])
    of = lambda *columns: measures.select("ref_month", "org_unit_id", *columns)
    return {
        "patients_registered": htn.patients_registered(t, as_of, sums["registered"]),
        "patients_under_care": htn.patients_under_care(t, as_of, sums["under_care"]),
        "patients_category": htn.patients_category(t, as_of, sums["category"]),
        "overdue_start_of_month": sums["overdue"],
        "overdue_patients_called": sums["called"],
        "overdue_returned_to_care": sums["returned"],
        "blood_sugar_controlled": of("diabetes_patients_under_care", "diabetes_controlled"),
        "blood_sugar_severity": of("diabetes_patients_under_care", "uncontrolled_moderate", "uncontrolled_high"),
        "blood_sugar_missed_visits": of(F.col("missed_denominator").alias("diabetes_patients_under_care"), "missed_visit"),
        "dm_patients_under_care": dm.dm_patients_under_care(t, as_of, sums["diabetes_under_care"]),
        "dm_bp_control": of(
            F.col("diabetes_patients_under_care").alias("dm_patients_under_care"), "bp_controlled_140_90", "bp_controlled_130_80"
        ),
    }


def patient_views(t: Tables) -> dict[str, DataFrame]:
    t = with_sorted_patients(t)
    return {"overdue_patients": overdue.overdue_patients(t), "cohort_patient_details": cohort.cohort_patient_details(t)}


def compute_views(t: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """Every published view."""
    return monthly_views(t, as_of, compute_sums(t, as_of)) | patient_views(t)


def only_patients(t: Tables, ids: DataFrame) -> Tables:
    """The clinical rows of the patients in ``ids`` (patient_id)."""
    own = {n: t.get(n).join(ids, "patient_id", "left_semi") for n in ("patients", "encounters", "scheduled_visits", "call_results")}
    visits = lookup_table(own["encounters"].select(F.col("id").alias("encounter_id")))
    return t.replace(**own, **{n: t.get(n).join(visits, "encounter_id", "left_semi") for n in ("blood_pressures", "blood_sugars")})


class Publications:
    """Publication folders below ``root``; the latest marked one is current.

    Each view is stored as parts (one per month, or per patient bucket) and a
    publication's manifest lists the part folder of every (view, part). A
    refresh writes only the parts that change into its own folder and lists
    the earlier folders for the rest, so unchanged rows are neither recomputed
    nor rewritten, and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = TableStore(spark, self.root)

    def current(self) -> str | None:
        marked = [c for c in self._fs._children(self.root) if c.startswith("p") and self._exists(f"{self.root}/{c}/{MARKER}")]
        return f"{self.root}/{marked[-1]}" if marked else None

    def _exists(self, path: str) -> bool:
        fs, p = self._fs._fs_path(path)
        return bool(fs.exists(p))

    def _mark(self, folder: str) -> None:
        fs, p = self._fs._fs_path(f"{folder}/{MARKER}")
        fs.create(p, False).close()

    def new_folder(self) -> str:
        existing = [c for c in self._fs._children(self.root) if c.startswith("p")]
        seq = max((int(c[1:7]) for c in existing if c[1:7].isdigit()), default=0) + 1
        return f"{self.root}/p{seq:06d}-{uuid.uuid4().hex[:8]}"

    def _write_parts(self, folder: str, name: str, df: DataFrame) -> list[tuple]:
        """Write ``df`` split into parts; return manifest entries (view, part, path, schema)."""
        part = F.col("ref_month").cast("string") if name in MONTHLY_VIEWS else patient_bucket().cast("string")
        target = f"{folder}/{name}"
        # balanced by size: a large part is written by several tasks, small ones share a task
        df.withColumn("_part", part).hint("rebalance", "_part").write.mode("errorifexists").partitionBy("_part").parquet(target)
        schema = df.schema.json()
        entries = [(name, None, None, schema)]
        for child in self._fs._children(target):
            if child.startswith("_part="):
                value = child[len("_part="):]
                entries.append((name, None if value == "__HIVE_DEFAULT_PARTITION__" else value, f"{target}/{child}", schema))
        return entries

    def _commit(self, folder: str, entries: list[tuple]) -> str:
        manifest = self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
        self._mark(folder)
        return folder

    def _write_all(self, folder: str, views: dict[str, DataFrame]) -> list[tuple]:
        """Write views as concurrent jobs (they are independent); manifest entries of all."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            parts = list(pool.map(lambda item: self._write_parts(folder, *item), views.items()))
        return [e for p in parts for e in p]

    def write_sums(self, folder: str, sums: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write a publication's sums as concurrent jobs; the written tables."""
        from concurrent.futures import ThreadPoolExecutor

        def write(item: tuple[str, DataFrame]) -> None:
            item[1].write.mode("errorifexists").parquet(f"{folder}/{SUMS_FOLDER}/{item[0]}")

        with ThreadPoolExecutor(max_workers=WRITERS) as pool:
            list(pool.map(write, sums.items()))
        return self.read_sums(folder)

    def read_sums(self, folder: str) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(f"{folder}/{SUMS_FOLDER}/{name}") for name in SUMS}

    def publish(self, folder: str, views: dict[str, DataFrame]) -> str:
        entries = self._write_all(folder, {name: views[name] for name in MONTHLY_VIEWS + PATIENT_VIEWS})
        return self._commit(folder, entries)

    def republish(self, folder: str, base: str, changed: dict[str, DataFrame], replaced_parts: DataFrame) -> str:
        """A new publication: ``changed`` rows for the (view, part) pairs of
        ``replaced_parts``, the parts of ``base`` for everything else."""
        entries = [e for e in self._write_all(folder, changed) if e[1] is not None]
        old = self.spark.read.parquet(f"{base}/_manifest")
        kept = old.filter(F.col("part").isNotNull()).join(replaced_parts, ["view_name", "part"], "left_anti")
        # the manifest is metadata (one row per view part), small by construction
        entries += [tuple(r) for r in kept.collect()]
        entries += [tuple(r) for r in old.filter(F.col("part").isNull()).collect()]
        return self._commit(folder, entries)

    def read(self, folder: str, name: str) -> DataFrame:
        from pyspark.sql.types import StructType

        m = self.spark.read.parquet(f"{folder}/_manifest").filter(F.col("view_name") == name).collect()
        schema = StructType.fromJson(__import__("json").loads(m[0]["schema_json"]))
        paths = sorted(r["path"] for r in m if r["path"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


MANIFEST_SCHEMA = "view_name string, part string, path string, schema_json string"


def publication_counts(pubs: Publications, folder: str) -> DataFrame:
    """(view_name, ref_month, row_count) of a publication."""
    parts = []
    for name in MONTHLY_VIEWS:
        parts.append(
            pubs.read(folder, name).groupBy("ref_month").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"), "ref_month", "row_count"
            )
        )
    for name in PATIENT_VIEWS:
        parts.append(
            pubs.read(folder, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"), F.lit(None).cast("date").alias("ref_month"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def affected_months(t: Tables, line_list: DataFrame, as_of: dt.date) -> DataFrame:
    """(view_name, ref_month) pairs that applying ``line_list`` can change.

    Dated views: the earliest month that can change is the least of the upload's
    encounter, call and schedule months and of the registration months, stored
    and uploaded, of its patients (a new reading or a death call changes a
    patient's rows from registration on); from it to the as-of month every spine
    month may change. Call views (no as-of cut): the call months of every patient
    the upload touches, stored and new: the patient's status may change, and a
    visit can complete the 15-day return of any of these calls.
    """
    return months_of_rows(t, stage_rows(line_list), as_of)


def months_of_rows(t: Tables, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """:func:`affected_months` of rows that are staged already."""
    touched = rows.select("patient_id").distinct()
    uploaded = F.least(*(month_index(c) for c in ("registration_date", "call_date", "scheduled_date")))
    lows = (
        rows.select(uploaded.alias("_m"))
        .unionByName(encounter_writes(rows).select(month_index("encounter_date").alias("_m")))
        .unionByName(t.patients.join(touched, "patient_id", "left_semi").select(month_index("registration_date").alias("_m")))
    )
    end = index_of_date(as_of)
    lo = lows.agg(F.min("_m").alias("lo"))
    months = lo.select(F.explode(F.when(F.col("lo") <= F.lit(end), F.sequence("lo", F.lit(end)))).alias("ref_idx"))
    spine_after = spine_indexes(t.patients.select("registration_date").unionByName(rows.select("registration_date")), as_of)
    dated = months.join(spine_after, "ref_idx").select(month_of_index("ref_idx").alias("ref_month"))

    call_months = (
        t.call_results.join(touched, "patient_id", "left_semi").select(month_index("call_date").alias("_m"))
        .unionByName(rows.filter(F.col("call_date").isNotNull()).select(month_index("call_date").alias("_m")))
        .distinct()
        .select(month_of_index("_m").alias("ref_month"))
    )
    call_views = ("overdue_patients_called", "overdue_returned_to_care")
    parts = [
        (call_months if name in call_views else dated).select(F.lit(name).alias("view_name"), "ref_month")
        for name in MONTHLY_VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_staged_tables(t: Tables, folder: str) -> Tables:
    """Write the patient tables of ``t`` once in ``folder``, so views read them back instead of selecting their rows again."""
    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return t.spark.read.parquet(f"{folder}/{name}")

    return t.replace(**materialize_all({n: t.get(n) for n in CLINICAL_ORDER if n != "org_units"}, write, WRITERS))


def with_staged_events(t: Tables, folder: str) -> Tables:
    """Stage the patient-month events (the costly compaction of encounters and
    readings) once in ``folder`` so all monthly views read them back."""
    path = f"{folder}/{PATIENT_MONTH_EVENTS}"
    patient_month_events(t).write.mode("errorifexists").parquet(path)
    return t.with_derived(**{PATIENT_MONTH_EVENTS: t.spark.read.parquet(path)})


def publish(t: Tables, as_of: dt.date, root: str) -> tuple[Publications, str]:
    """Compute and publish every view for ``as_of`` below ``root``."""
    pubs = Publications(t.spark, root)
    staged = with_staged_events(t, f"{pubs.root}/_work/{uuid.uuid4().hex[:12]}")
    folder = pubs.new_folder()
    sums = pubs.write_sums(folder, compute_sums(staged, as_of))
    return pubs, pubs.publish(folder, monthly_views(t, as_of, sums) | patient_views(t))


def refresh(t: Tables, line_list: DataFrame, as_of: dt.date, root: str) -> tuple[Publications, str]:
    """Apply the deliveries of ``line_list`` not yet applied, then publish anew
    from the current publication's sums and the touched patients alone.

    Clinical tables live in ``<root>/tables`` (versions, see TableStore); the
    applied deliveries are recorded there too, so a refresh with nothing new
    returns the current publication unchanged and a stopped refresh can rerun.
    """
    spark = t.spark
    pubs = Publications(spark, root)
    folder = pubs.current()
    if folder is None:
        raise FileNotFoundError(f"no publication under {root}; publish first")
    store = TableStore(spark, f"{root}/tables")
    deliveries = line_list.select("source_file", "uploaded_at").distinct()
    applied = store.read("applied_deliveries") if store.exists("applied_deliveries") else None
    new_deliveries = deliveries if applied is None else deliveries.join(applied, ["source_file", "uploaded_at"], "left_anti")
    # positions in the delivered files are taken before the rows are copied
    src = as_line_list(line_list)
    store.write("pending_line_list", src.join(new_deliveries, ["source_file", "uploaded_at"], "left_semi"))
    pending = store.read("pending_line_list")
    if pending.isEmpty():
        return pubs, folder

    current = t.replace(**{n: store.read(n) for n in CLINICAL_ORDER if store.exists(n)})
    # a refresh stopped before it recorded its deliveries runs again under the same number
    number = len(store.versions("applied_deliveries"))
    after = t.replace(**run_ingest(t, pending, store, batch=number))
    rows = store.read("staged_rows")
    store.write("affected_months", months_of_rows(current, rows, as_of))
    # patients of the upload, and any whose record the load changed
    record = lambda p: p.select("patient_id", F.struct(*sorted(c for c in p.columns if c != "patient_id")).alias("record"))
    both = record(after.patients).alias("a").join(record(current.patients).hint("merge").alias("b"), "patient_id", "left")
    changed_ids = both.where(~F.col("a.record").eqNullSafe(F.col("b.record"))).select("patient_id")
    store.write("touched_patients", rows.select("patient_id").union(changed_ids).distinct())
    touched = lookup_table(store.read("touched_patients"))
    work = f"{root}/_work/{uuid.uuid4().hex[:12]}"
    own = lambda tables, place: with_staged_events(with_staged_tables(only_patients(tables, touched), place), place)
    was, now = own(current, f"{work}/was"), own(after, f"{work}/now")

    target = pubs.new_folder()
    sums = pubs.write_sums(target, changed_sums(pubs.read_sums(folder), was, now, as_of))
    months = store.read("affected_months").select("view_name", F.col("ref_month").cast("string").alias("part"))
    buckets = touched.select(patient_bucket().alias("_b")).distinct()
    changed = {}
    for name, view in monthly_views(after, as_of, sums).items():
        keep = months.filter(F.col("view_name") == name).select(F.col("part").cast("date").alias("ref_month"))
        changed[name] = view.join(F.broadcast(keep), "ref_month", "left_semi")
    for name, view in patient_views(now).items():
        others = pubs.read(folder, name).join(F.broadcast(buckets), patient_bucket() == F.col("_b"), "left_semi")
        changed[name] = others.join(touched, "patient_id", "left_anti").unionByName(view)
        months = months.unionByName(buckets.select(F.lit(name).alias("view_name"), F.col("_b").cast("string").alias("part")))
    new_folder = pubs.republish(target, folder, changed, months)
    done = new_deliveries if applied is None else applied.unionByName(new_deliveries)
    store.write("applied_deliveries", done)
    return pubs, new_folder
