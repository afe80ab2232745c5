"""Keyed upserts of accepted line-list rows into the clinical tables.

Every table is merged set-wise: accepted rows are reduced per key with
order-aware aggregates (``min``/``max`` of a struct led by the file-order key,
i.e. first or last writer), then combined with the stored rows by a join on
the key. All reductions are map-side combined, so a key that holds a large
share of the rows (such as a placeholder national id) never lands whole in one
task. Units are identified by their path of 'level:name' from the top;
patients, encounters, readings, schedules and calls by their natural keys.
New ids are derived from those keys with a 64-bit hash, so re-running a load
yields the same ids and the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.text import is_death_call
from carecohort.hierarchy_levels import configured_levels, hierarchy_levels, sync_levels
from carecohort.operators.closure import END_LOOP, END_ROOT, ancestor_paths
from carecohort.operators.lookup import lookup_table
from carecohort.plans.line_list import accepted_rows, clean_rows, file_order
from carecohort.tables import Tables

PATH_SEPARATOR = " > "
LEVEL_COLUMNS = tuple(f"level_{k}" for k in range(1, 7))
_NEW_ID_BIT = 1 << 62


#: tables stored in patient buckets, so a load rewrites only the buckets it touches
BUCKETED_TABLES = ("patients", "encounters", "blood_pressures", "blood_sugars", "scheduled_visits", "call_results")
BUCKET_COL = "_bucket"
#: quarantine and audit rows are stored by the load that wrote them, so a repeated load replaces its own
BATCH_COL = "_batch"
BUCKETS_CONF = "carecohort.table_buckets"
DEFAULT_BUCKETS = 64


def bucket_count(spark) -> int:
    """Patient buckets of the stored tables (session setting ``carecohort.table_buckets``)."""
    return int(spark.conf.get(BUCKETS_CONF, None) or DEFAULT_BUCKETS)


def patient_bucket(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def new_id(*cols: Column | str) -> Column:
    """Deterministic id for a new row from its natural key: a 62-bit hash with
    bit 62 set, so it never equals the small serial ids of stored rows."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(_NEW_ID_BIT - 1))).bitwiseOR(F.lit(_NEW_ID_BIT))


# --------------------------------------------------------------------------- units

def with_chain(rows: DataFrame) -> DataFrame:
    """Add ``chain`` (non-NULL levels in order as (level, name)) and its ``path``."""
    items = F.array(*[F.struct(F.lit(k).alias("level"), F.col(c).alias("name")) for k, c in enumerate(LEVEL_COLUMNS, 1)])
    chain = F.filter(items, lambda x: x["name"].isNotNull())
    return rows.withColumn("chain", chain).withColumn("path", _path_of(F.col("chain")))


def _path_of(chain: Column) -> Column:
    return F.array_join(F.transform(chain, lambda x: F.concat(x["level"].cast("string"), F.lit(":"), x["name"])), PATH_SEPARATOR)


def org_unit_paths(org_units: DataFrame) -> DataFrame:
    """(org_unit_id, path, reaches_root) for stored units whose ancestry has no cycle."""
    walk = ancestor_paths(org_units.select("id", "parent_id")).filter(F.col("end") != END_LOOP)
    x = walk.select("node", "end", F.posexplode("path").alias("depth", "_anc"))
    info = org_units.select(F.col("id").alias("_anc"), "level", "name")
    x = x.join(info, "_anc")
    parts = F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("k"), F.concat(F.col("level").cast("string"), F.lit(":"), F.col("name")).alias("s"))))
    return x.groupBy("node", "end").agg(parts.alias("_p")).select(
        F.col("node").alias("org_unit_id"),
        F.array_join(F.transform("_p", lambda e: e["s"]), PATH_SEPARATOR).alias("path"),
        (F.col("end") == END_ROOT).alias("reaches_root"),
    )


def chain_units(chains: DataFrame) -> DataFrame:
    """Distinct units named by chains: (path, name, level, parent_path)."""
    distinct = chains.select("chain").distinct()
    prefixes = distinct.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("chain")), lambda i: F.slice("chain", 1, i))).alias("prefix")
    ).distinct()
    n = F.size("prefix")
    last = F.element_at("prefix", -1)
    return prefixes.select(
        _path_of(F.col("prefix")).alias("path"),
        last["name"].alias("name"),
        last["level"].alias("level"),
        F.when(n > 1, _path_of(F.slice("prefix", 1, n - 1))).alias("parent_path"),
    )


def match_units(units: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Add ``existing_id``: the stored unit with the same path from a root (smallest id)."""
    stored = (
        unit_paths.filter("reaches_root")
        .groupBy("path")
        .agg(F.min("org_unit_id").alias("existing_id"))
    )
    return units.join(stored, "path", "left")


def line_list_org_units(t: Tables) -> DataFrame:
    chains = with_chain(accepted_rows(clean_rows(t.line_list)))
    return match_units(chain_units(chains), org_unit_paths(t.org_units)).select(
        "path", "name", "level", "parent_path", "existing_id"
    )


def merged_org_units(units: DataFrame, org_units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unit table with new units added, and the (path -> id) map of chain units."""
    ids = units.select("path", "parent_path", "name", "level", F.coalesce("existing_id", new_id(F.lit("org_unit"), "path")).alias("id"))
    parent_ids = ids.select(F.col("path").alias("parent_path"), F.col("id").alias("parent_id"))
    new = ids.join(units.filter(F.col("existing_id").isNull()).select("path"), "path", "left_semi").join(
        parent_ids, "parent_path", "left"
    )
    table = org_units.select("id", "name", "level", "parent_id").unionByName(new.select("id", "name", "level", "parent_id"))
    return table, ids.select("path", "id")


def build_org_units(chains: DataFrame, org_units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units named by rows of ``level_1``..``level_6`` names (e.g. a seed list of
    chains): existing units keep their ids, new ones get path-derived ids.
    Returns the unit table and the (path, id) map of every unit named."""
    units = match_units(chain_units(with_chain(chains.select(*LEVEL_COLUMNS)).select("chain")), org_unit_paths(org_units))
    return merged_org_units(units, org_units)


# --------------------------------------------------------------------------- rows

def stage_rows(line_list: DataFrame) -> DataFrame:
    return stage_accepted(accepted_rows(clean_rows(line_list)))


def stage_accepted(accepted: DataFrame) -> DataFrame:
    """Accepted typed rows with their unit ``path`` and file-order key ``ord``."""
    levels = [F.concat(F.lit(f"{k}:"), c) for k, c in enumerate(LEVEL_COLUMNS, 1)]  # NULL where the row names none
    return accepted.withColumn("path", F.concat_ws(PATH_SEPARATOR, *levels)).withColumn("ord", file_order())



def _with_stored_path(df: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Add ``_stored_path``: the path of the row's stored ``org_unit_id``."""
    sp = unit_paths.select(F.col("org_unit_id").alias("_oid"), F.col("path").alias("_stored_path"))
    return df.join(sp, df["org_unit_id"] == sp["_oid"], "left").drop("_oid")


def merge_patients(rows: DataFrame, patients: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Patients after the upsert, with ``org_path`` (see module doc)."""
    death = is_death_call("call_result", "removed_reason") & F.col("call_date").isNotNull()
    agg = rows.groupBy("patient_id").agg(
        F.min("registration_date").alias("_reg"),
        F.min(F.struct("ord", "patient_name", "gender", "phone_number", "birth_date", "path")).alias("_first"),
        F.min(F.when(death, F.struct("ord", "call_date"))).alias("_death"),
    )
    p = _with_stored_path(patients, unit_paths)
    j = p.join(agg, "patient_id", "full")
    old = F.col("patient_status").isNotNull()
    status = F.when(old, F.col("patient_status")).otherwise(F.lit("ALIVE"))
    dies = (status == "ALIVE") & F.col("_death").isNotNull()
    return j.select(
        "patient_id",
        F.when(old, F.col("patient_name")).otherwise(F.col("_first.patient_name")).alias("patient_name"),
        F.when(old, F.col("gender")).otherwise(F.col("_first.gender")).alias("gender"),
        F.when(old, F.col("phone_number")).otherwise(F.col("_first.phone_number")).alias("phone_number"),
        F.when(dies, F.lit("DEAD")).otherwise(status).alias("patient_status"),
        F.when(old, F.least("registration_date", "_reg")).otherwise(F.col("_reg")).alias("registration_date"),
        F.when(old, F.col("birth_date")).otherwise(F.col("_first.birth_date")).alias("birth_date"),
        F.when(dies, F.coalesce("death_date", F.col("_death.call_date"))).otherwise(F.col("death_date")).alias("death_date"),
        F.when(old, F.col("org_unit_id")).alias("org_unit_id"),
        F.when(old, F.col("_stored_path")).otherwise(F.col("_first.path")).alias("org_path"),
    )


def encounter_writes(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per encounter a line-list row writes, with what it writes there and the row's columns ``keep``.

    Both follow-up dates: the blood pressure goes to the hypertension date, the
    sugar to the diabetes date, a row with neither to the hypertension date.
    Otherwise one encounter at the first of the follow-ups, last visit and
    registration; a row with no reading falling back to registration only
    inserts the encounter if it is absent (``fallback``).
    """
    has_bp = F.col("systolic").isNotNull() | F.col("diastolic").isNotNull()
    has_sugar = F.col("sugar_value").isNotNull()
    both = F.col("htn_followup").isNotNull() & F.col("dm_followup").isNotNull()
    single = F.coalesce("htn_followup", "dm_followup", "last_visit", "registration_date")
    fallback = (
        F.col("htn_followup").isNull() & F.col("dm_followup").isNull() & F.col("last_visit").isNull() & ~has_bp & ~has_sugar
    )

    def w(date: Column, bp: Column, sugar: Column, fb: Column) -> Column:
        return F.struct(date.alias("encounter_date"), bp.alias("writes_bp"), sugar.alias("writes_sugar"), fb.alias("fallback"))

    f = F.lit(False)
    split = F.array(
        F.when(has_bp, w(F.col("htn_followup"), F.lit(True), f, f)),
        F.when(has_sugar, w(F.col("dm_followup"), f, F.lit(True), f)),
        F.when(~has_bp & ~has_sugar, w(F.col("htn_followup"), f, f, f)),
    )
    one = F.array(w(single, has_bp, has_sugar, fallback))
    writes = F.filter(F.when(both, split).otherwise(one), lambda x: x.isNotNull())
    return rows.select(
        "patient_id", "ord", "path", "systolic", "diastolic", "sugar_type", "sugar_value", *keep, F.explode(writes).alias("_w")
    ).select(
        "patient_id",
        F.col("_w.encounter_date").alias("encounter_date"),
        "ord",
        "path",
        F.col("_w.writes_bp").alias("writes_bp"),
        F.col("_w.writes_sugar").alias("writes_sugar"),
        F.col("_w.fallback").alias("fallback"),
        "systolic",
        "diastolic",
        "sugar_type",
        "sugar_value",
        *keep,
    )


def merge_encounters(writes: DataFrame, encounters: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Encounters after the upsert: (id, patient_id, encounter_date, org_unit_id, org_path, new_path).

    ``new_path`` is the unit path to resolve for rows whose unit comes from the
    line list; ``org_unit_id`` is kept for rows whose stored unit stays.
    """
    agg = writes.groupBy("patient_id", "encounter_date").agg(
        F.max(F.when(~F.col("fallback"), F.struct("ord", "path"))).alias("_last"),
        F.min(F.when(F.col("fallback"), F.struct("ord", "path"))).alias("_first_fb"),
    )
    stored = encounters.groupBy("patient_id", "encounter_date").agg(
        F.min(F.struct("id", "org_unit_id")).alias("_s")
    ).select("patient_id", "encounter_date", F.col("_s.id").alias("id"), F.col("_s.org_unit_id").alias("org_unit_id"))
    e = _with_stored_path(stored, unit_paths)
    j = e.join(agg, ["patient_id", "encounter_date"], "full")
    old = F.col("id").isNotNull()
    regular = F.col("_last").isNotNull()
    new_path = F.when(regular, F.col("_last.path")).when(~old, F.col("_first_fb.path"))
    return j.select(
        F.coalesce("id", new_id(F.lit("encounter"), "patient_id", "encounter_date")).alias("id"),
        "patient_id",
        "encounter_date",
        F.when(new_path.isNull(), F.col("org_unit_id")).alias("org_unit_id"),
        F.coalesce(new_path, F.col("_stored_path")).alias("org_path"),
        new_path.alias("new_path"),
    )


def stored_readings(readings: DataFrame, encounters: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Stored readings by (patient_id, encounter_date)."""
    enc = encounters.select(F.col("id").alias("encounter_id"), "patient_id", "encounter_date").hint("merge")
    return (
        readings.join(enc, "encounter_id")
        .groupBy("patient_id", "encounter_date")
        .agg(F.max(F.struct("id", *values)).alias("_s"))
        .select("patient_id", "encounter_date", *[F.col(f"_s.{v}").alias(v) for v in values])
    )


def merge_readings(
    writes: DataFrame,
    readings: DataFrame,
    encounters: DataFrame,
    flag: str,
    values: tuple[str, ...],
    stored_values: tuple[str, ...],
) -> DataFrame:
    """Readings after the upsert, keyed by (patient_id, encounter_date): the last
    writing row in file order wins over the stored reading."""
    written = (
        writes.filter(F.col(flag))
        .groupBy("patient_id", "encounter_date")
        .agg(F.max(F.struct("ord", *values)).alias("_w"))
        .select("patient_id", "encounter_date", *[F.col(f"_w.{v}").alias(s) for v, s in zip(values, stored_values)])
    )
    stored = stored_readings(readings, encounters, stored_values)
    keep = stored.join(written.select("patient_id", "encounter_date"), ["patient_id", "encounter_date"], "left_anti")
    return written.unionByName(keep)


def merge_blood_pressures(writes: DataFrame, blood_pressures: DataFrame, encounters: DataFrame) -> DataFrame:
    return merge_readings(
        writes, blood_pressures, encounters, "writes_bp", ("systolic", "diastolic"), ("systolic_bp", "diastolic_bp")
    )


def merge_blood_sugars(writes: DataFrame, blood_sugars: DataFrame, encounters: DataFrame) -> DataFrame:
    return merge_readings(
        writes, blood_sugars, encounters, "writes_sugar", ("sugar_type", "sugar_value"), ("blood_sugar_type", "blood_sugar_value")
    )


def merge_scheduled_visits(rows: DataFrame, scheduled: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Stored schedules unchanged; a new (patient, date) takes its first row's unit."""
    new = (
        rows.filter(F.col("scheduled_date").isNotNull())
        .groupBy("patient_id", "scheduled_date")
        .agg(F.min(F.struct("ord", "path")).alias("_f"))
    )
    stored = scheduled.groupBy("patient_id", "scheduled_date").agg(F.min(F.struct("scheduled_id", "org_unit_id")).alias("_s"))
    stored = stored.select("patient_id", "scheduled_date", F.col("_s.scheduled_id").alias("scheduled_id"), F.col("_s.org_unit_id").alias("org_unit_id"))
    s = _with_stored_path(stored, unit_paths)
    j = s.join(new, ["patient_id", "scheduled_date"], "full")
    old = F.col("scheduled_id").isNotNull()
    return j.select(
        F.coalesce("scheduled_id", new_id(F.lit("scheduled"), "patient_id", "scheduled_date")).alias("scheduled_id"),
        "patient_id",
        "scheduled_date",
        F.when(old, F.col("org_unit_id")).alias("org_unit_id"),
        F.when(old, F.col("_stored_path")).otherwise(F.col("_f.path")).alias("org_path"),
        F.when(~old, F.col("_f.path")).alias("new_path"),
    )


def merge_call_results(rows: DataFrame, calls: DataFrame, unit_paths: DataFrame) -> DataFrame:
    """Last row's outcome per (patient, call date) wins; the stored unit is kept."""
    new = (
        rows.filter(F.col("call_date").isNotNull())
        .groupBy("patient_id", "call_date")
        .agg(
            F.max(F.struct("ord", "call_result", "removed_reason")).alias("_l"),
            F.min(F.struct("ord", "path")).alias("_f"),
        )
    )
    stored = calls.groupBy("patient_id", "call_date").agg(
        F.min(F.struct("call_id", "org_unit_id", "result_type", "removed_reason")).alias("_s")
    ).select(
        "patient_id", "call_date",
        F.col("_s.call_id").alias("call_id"), F.col("_s.org_unit_id").alias("org_unit_id"),
        F.col("_s.result_type").alias("result_type"), F.col("_s.removed_reason").alias("removed_reason"),
    )
    s = _with_stored_path(stored, unit_paths)
    j = s.join(new, ["patient_id", "call_date"], "full")
    old = F.col("call_id").isNotNull()
    written = F.col("_l").isNotNull()
    return j.select(
        F.coalesce("call_id", new_id(F.lit("call"), "patient_id", "call_date")).alias("call_id"),
        "patient_id",
        "call_date",
        F.when(written, F.col("_l.call_result")).otherwise(F.col("result_type")).alias("result_type"),
        F.when(written, F.col("_l.removed_reason")).otherwise(F.col("removed_reason")).alias("removed_reason"),
        F.when(old, F.col("org_unit_id")).alias("org_unit_id"),
        F.when(old, F.col("_stored_path")).otherwise(F.col("_f.path")).alias("org_path"),
        F.when(~old, F.col("_f.path")).alias("new_path"),
    )


# --------------------------------------------------------------------------- views

def line_list_patients(t: Tables) -> DataFrame:
    rows = stage_rows(t.line_list)
    return merge_patients(rows, t.patients, lookup_table(org_unit_paths(t.org_units))).drop("org_unit_id")


def line_list_encounters(t: Tables) -> DataFrame:
    writes = encounter_writes(stage_rows(t.line_list))
    return merge_encounters(writes, t.encounters, lookup_table(org_unit_paths(t.org_units))).select(
        "patient_id", "encounter_date", "org_path"
    )


def line_list_blood_pressures(t: Tables) -> DataFrame:
    writes = encounter_writes(stage_rows(t.line_list))
    return merge_blood_pressures(writes, t.blood_pressures, t.encounters)


def line_list_blood_sugars(t: Tables) -> DataFrame:
    writes = encounter_writes(stage_rows(t.line_list))
    return merge_blood_sugars(writes, t.blood_sugars, t.encounters)


def line_list_scheduled_visits(t: Tables) -> DataFrame:
    rows = stage_rows(t.line_list)
    return merge_scheduled_visits(rows, t.scheduled_visits, lookup_table(org_unit_paths(t.org_units))).select(
        "patient_id", "scheduled_date", "org_path"
    )


def line_list_call_results(t: Tables) -> DataFrame:
    rows = stage_rows(t.line_list)
    return merge_call_results(rows, t.call_results, lookup_table(org_unit_paths(t.org_units))).select(
        "patient_id", "call_date", "result_type", "removed_reason", "org_path"
    )


# --------------------------------------------------------------------------- whole load

CLINICAL_ORDER = (
    "org_units",
    "patients",
    "encounters",
    "blood_pressures",
    "blood_sugars",
    "scheduled_visits",
    "call_results",
)


def _resolve(df: DataFrame, path_ids: DataFrame, path_col: str = "new_path") -> DataFrame:
    """Fill ``org_unit_id`` from ``path_col`` where the unit comes from the line list."""
    m = path_ids.select(F.col("path").alias(path_col), F.col("id").alias("_pid"))
    return df.join(m, path_col, "left").withColumn("org_unit_id", F.coalesce("org_unit_id", "_pid")).drop("_pid")


def materialize_all(frames: dict[str, DataFrame], materialize, parallel: int = 1) -> dict[str, DataFrame]:
    """Apply ``materialize`` to every frame; with ``parallel`` > 1 as concurrent
    Spark jobs submitted from a small thread pool (independent writes then
    overlap their scheduling and use cores a single job leaves idle)."""
    if parallel <= 1 or len(frames) <= 1:
        return {name: materialize(name, df) for name, df in frames.items()}
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(parallel, len(frames))) as pool:
        futures = {name: pool.submit(materialize, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def apply_line_list(t: Tables, rows: DataFrame, materialize=None, parallel: int = 1) -> dict[str, DataFrame]:
    """The seven clinical tables after applying staged rows (see :func:`stage_rows`).

    ``materialize(name, df) -> df``, if given, is called on each table as soon
    as it is complete (e.g. to write it and read it back), so tables built
    from it (readings from encounters) do not recompute it. Tables that do not
    depend on each other are materialized together (``parallel`` jobs at once).
    Patient-keyed tables carry ``_bucket``, the patient bucket of each row.
    """
    buckets = bucket_count(t.spark)
    if materialize is None:
        def materialize(name: str, df: DataFrame) -> DataFrame:
            return df
    unit_paths = lookup_table(org_unit_paths(t.org_units))
    units = match_units(chain_units(_chains_of(rows)), unit_paths)
    org_units, path_ids = merged_org_units(units, t.org_units)
    path_ids = lookup_table(path_ids)

    patients = merge_patients(rows, t.patients, unit_paths)
    patients = patients.withColumn("new_path", F.when(F.col("org_unit_id").isNull(), F.col("org_path")))
    patients = _resolve(patients, path_ids).select(
        "patient_id", "patient_name", "gender", "phone_number", "patient_status",
        "registration_date", "birth_date", "death_date", "org_unit_id",
    )
    writes = encounter_writes(rows)
    enc = _resolve(merge_encounters(writes, t.encounters, unit_paths), path_ids)
    sched = _resolve(merge_scheduled_visits(rows, t.scheduled_visits, unit_paths), path_ids).select(
        "scheduled_id", "patient_id", "scheduled_date", "org_unit_id"
    )
    calls = _resolve(merge_call_results(rows, t.call_results, unit_paths), path_ids).select(
        "call_id", "patient_id", "call_date", "result_type", "removed_reason", "org_unit_id"
    )
    done = materialize_all(
        {
            "org_units": org_units,
            "patients": patients.withColumn(BUCKET_COL, patient_bucket("patient_id", buckets)),
            "encounters": enc.select("id", "patient_id", "encounter_date", "org_unit_id").withColumn(
                BUCKET_COL, patient_bucket("patient_id", buckets)
            ),
            "scheduled_visits": sched.withColumn(BUCKET_COL, patient_bucket("patient_id", buckets)),
            "call_results": calls.withColumn(BUCKET_COL, patient_bucket("patient_id", buckets)),
        },
        materialize,
        parallel,
    )
    # encounters are joined by sorting: their ids take so little room in files that the planner would broadcast millions
    keys = done["encounters"].select(F.col("id").alias("encounter_id"), "patient_id", "encounter_date").hint("merge")

    def readings(merged: DataFrame, stored: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        with_ids = merged.join(keys, ["patient_id", "encounter_date"])
        old = stored.groupBy("encounter_id").agg(F.min("id").alias("id")).hint("merge")
        return with_ids.join(old, "encounter_id", "left").select(
            F.coalesce("id", new_id(F.lit("reading"), "encounter_id")).alias("id"),
            "encounter_id",
            *cols,
            patient_bucket("patient_id", buckets).alias(BUCKET_COL),
        )

    done.update(
        materialize_all(
            {
                "blood_pressures": readings(
                    merge_blood_pressures(writes, t.blood_pressures, t.encounters), t.blood_pressures, ("systolic_bp", "diastolic_bp")
                ),
                "blood_sugars": readings(
                    merge_blood_sugars(writes, t.blood_sugars, t.encounters), t.blood_sugars, ("blood_sugar_type", "blood_sugar_value")
                ),
            },
            materialize,
            parallel,
        )
    )
    return {name: done[name] for name in CLINICAL_ORDER}


def _chains_of(rows: DataFrame) -> DataFrame:
    return with_chain(rows.select(*LEVEL_COLUMNS).distinct()).select("chain")


def table_counts(spark, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of plain written tables, as one lazy union of counts."""
    return frame_counts({name: spark.read.parquet(path) for name, path in paths.items()})


def frame_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of the given tables, as one lazy union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def stored_touched(store, base: Tables, buckets: list[int], n_buckets: int) -> Tables:
    """The stored rows of the touched patient buckets only: whole folders from the
    store when the table is bucketed there, else the base table filtered. Readings of a
    base table have no patient; the merges find theirs through the encounters."""
    frames = {}
    for name in BUCKETED_TABLES:
        if store.exists(name) and store.is_bucketed(name):
            frames[name] = store.read_buckets(name, buckets)
        elif store.exists(name):
            frames[name] = store.read(name)
        else:
            frames[name] = base.get(name)
    in_buckets = patient_bucket("patient_id", n_buckets).isin(buckets)
    for name in ("patients", "encounters", "scheduled_visits", "call_results"):
        frames[name] = frames[name].filter(in_buckets)
    frames["org_units"] = store.read("org_units") if store.exists("org_units") else base.org_units
    return base.replace(**frames)


def _stored_levels(t: Tables, store) -> DataFrame:
    if store.exists("hierarchy_levels"):
        return store.read("hierarchy_levels")
    return t.get("hierarchy_levels") if t.has("hierarchy_levels") else hierarchy_levels(t.spark)


def run_ingest(t: Tables, line_list: DataFrame, store, batch: int = 0, parallel: int = 4) -> dict[str, DataFrame]:
    """Apply a batch of line-list rows to the tables in ``store`` (or ``t`` for
    tables not yet in the store); quarantine rejects and write the per-file
    audit, which replace those of an earlier load with the same ``batch`` number
    and join those of other loads; bring the hierarchy levels up to date. Accepted
    rows are staged once as a table, which also cuts the lineage before the
    merges. Only the patient buckets the batch touches are read, merged and
    written; the other buckets stay as they are. Returns the tables after the
    load (read back from the store)."""
    from carecohort.plans.line_list import accepted_of, audit_of, rejects_of, typed_rows

    store.write("typed_rows", typed_rows(line_list))
    typed = store.read("typed_rows")
    side = {"line_list_rejects": rejects_of(typed), "ingest_audit": audit_of(typed)}
    side["staged_rows"] = stage_accepted(accepted_of(typed))
    side["hierarchy_levels"] = sync_levels(_stored_levels(t, store), configured_levels(t.spark))
    spark = typed.sparkSession
    n_buckets = bucket_count(spark)

    def write_plain(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(store.write(name, df))

    def write_side(name: str, df: DataFrame) -> DataFrame:
        if name not in ("line_list_rejects", "ingest_audit"):
            return write_plain(name, df)
        store.write_buckets(name, df.withColumn(BATCH_COL, F.lit(batch)), BATCH_COL, [batch])
        return store.read(name)

    rows = materialize_all(side, write_side, parallel)["staged_rows"]
    # the touched buckets: at most the bucket count, so a small list on the driver
    touched = sorted(r[0] for r in rows.select(patient_bucket("patient_id", n_buckets)).distinct().collect())
    current = stored_touched(store, t, touched, n_buckets)

    def materialize(name: str, df: DataFrame) -> DataFrame:
        if name not in BUCKETED_TABLES:
            return write_plain(name, df)
        if store.exists(name) and store.is_bucketed(name):
            store.write_buckets(name, df, BUCKET_COL, touched)
        elif len(touched) == n_buckets:
            store.write_buckets(name, df, BUCKET_COL, [])
        else:
            # first load into the store: the untouched rows of the base table join the touched ones
            rest = t.get(name)
            if name in ("blood_pressures", "blood_sugars"):
                # readings whose encounter is unknown belong to no patient and are not kept
                enc = t.encounters.select(F.col("id").alias("encounter_id"), "patient_id").hint("merge")
                rest = rest.join(enc, "encounter_id").withColumn(BUCKET_COL, patient_bucket("patient_id", n_buckets)).drop("patient_id")
            else:
                rest = rest.withColumn(BUCKET_COL, patient_bucket("patient_id", n_buckets))
            rest = rest.filter(~F.col(BUCKET_COL).isin(touched))
            store.write_buckets(name, df.unionByName(rest.select(*df.columns)), BUCKET_COL, [])
        return store.read_buckets(name, touched)

    apply_line_list(current, rows, materialize, parallel)
    return {name: store.read(name) for name in CLINICAL_ORDER}


def visits_with_readings(store) -> DataFrame:
    """Every stored visit with its unit path, blood pressure and blood sugar (NULL where it has none)."""
    paths = lookup_table(org_unit_paths(store.read("org_units")))
    visits = _with_stored_path(store.read("encounters"), paths)
    pressures = store.read("blood_pressures").select("encounter_id", "systolic_bp", "diastolic_bp")
    sugars = store.read("blood_sugars").select("encounter_id", "blood_sugar_type", "blood_sugar_value")
    by_visit = visits.withColumnRenamed("id", "encounter_id")
    return by_visit.join(pressures, "encounter_id", "left").join(sugars, "encounter_id", "left").select(
        "patient_id", "encounter_date", F.col("_stored_path").alias("org_path"),
        "systolic_bp", "diastolic_bp", "blood_sugar_type", "blood_sugar_value",
    )
