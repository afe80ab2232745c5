"""Entry points: one function per job, taking a session and a folder of tables.

Each function reads ``<tables_dir>/<table>.parquet`` lazily and returns the
job's DataFrame; jobs that write tables put them in a fresh folder below the
output root (see :mod:`carecohort.config`) and return their summary rows.
The reporting date comes from the ``as_of`` argument, else the session setting
``carecohort.as_of``, else :data:`carecohort.config.DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carecohort.config import new_run_dir, resolve_as_of
from carecohort.operators.spine import month_spine as _month_spine
from carecohort.plans import access as _access
from carecohort.plans import anonymise as _anonymise
from carecohort.plans import asof as _asof
from carecohort.plans import dm as _dm
from carecohort.plans import cohort as _cohort
from carecohort.plans import dropout as _dropout
from carecohort.plans import csv_load as _csv
from carecohort.plans import hierarchy as _hier
from carecohort.plans import htn as _htn
from carecohort.plans import ingest as _ingest
from carecohort.plans import line_list as _line_list
from carecohort.plans import rollups as _rollups
from carecohort.plans import visit_lists as _visits
from carecohort.plans import overdue as _overdue
from carecohort.plans import patients as _patients
from carecohort.plans import publish as _publish
from carecohort.plans import readings as _readings
from carecohort.plans import recover_ids as _recover
from carecohort.plans import supplied_csv as _supplied
from carecohort.plans import upload_quality as _uploads
from carecohort.plans import withdraw as _withdraw
from carecohort.hierarchy_levels import configured_levels, sync_levels
from carecohort.sources import sheets as _sheets
from carecohort.sources.store import TableStore
from carecohort.streaming.episode_stream import EPISODES, start_episode_stream
from carecohort.streaming.line_list_stream import start_line_list_stream
from carecohort.tables import load_tables

AsOf = dt.date | str | None


def month_spine(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Reference months from the earliest registration to the as-of month."""
    return _month_spine(load_tables(spark, tables_dir).patients, resolve_as_of(spark, as_of))


def patients_registered(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly cumulative and new registrations (alive, with a blood pressure) per unit."""
    return _htn.patients_registered(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def patients_under_care(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly alive patients under care and lost to follow-up per unit."""
    return _htn.patients_under_care(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def patients_category(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly hypertension cascade per unit."""
    return _htn.patients_category(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def htn_rates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly hypertension percentages per unit."""
    return _htn.htn_rates(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def indicators_time_range(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, range_months: int = 12
) -> DataFrame:
    """Under-care rows of a dashboard time range (6, 12, 24 or 60 months)."""
    return _htn.indicators_time_range(load_tables(spark, tables_dir), resolve_as_of(spark, as_of), range_months)


def blood_sugar_controlled(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly diabetes patients under care and controlled per unit."""
    return _dm.blood_sugar_controlled(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def blood_sugar_severity(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly diabetes patients moderately / highly uncontrolled per unit."""
    return _dm.blood_sugar_severity(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def blood_sugar_missed_visits(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly diabetes patients without a diabetes visit in 3 months per unit."""
    return _dm.blood_sugar_missed_visits(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def dm_patients_under_care(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Diabetes board under-care panel per unit."""
    return _dm.dm_patients_under_care(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def dm_bp_control(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly diabetes patients with a recent controlled blood pressure per unit."""
    return _dm.dm_bp_control(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def dm_rates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly diabetes percentages per unit."""
    return _dm.dm_rates(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def latest_bp_asof(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest blood pressure per patient and reference month."""
    return _asof.latest_bp_asof(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def latest_sugar_asof(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest blood sugar per patient and reference month."""
    return _asof.latest_sugar_asof(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def latest_visit_asof(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest visit months per patient and reference month."""
    return _asof.latest_visit_asof(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def latest_scheduled_asof(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest scheduled visit before each reference month per patient."""
    return _asof.latest_scheduled_asof(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def patient_month_snapshot(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None
) -> DataFrame:
    """Patient-month snapshot since registration, written partitioned by ref_month and read back."""
    snap = _asof.patient_month_snapshot(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))
    store = TableStore(spark, output_dir or new_run_dir(spark, "patient_month_snapshot"))
    path = store.write("patient_month_snapshot", snap.hint("rebalance", "ref_month"), partition_by=["ref_month"])
    return spark.read.parquet(path).select(*snap.columns)


def overdue_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient-level overdue list (not dated)."""
    return _overdue.overdue_patients(load_tables(spark, tables_dir))


def overdue_start_of_month(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly count of patients overdue on the first of the month per unit."""
    return _overdue.overdue_start_of_month(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def first_call_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First follow-up call of each patient in each month."""
    return _overdue.first_call_per_month(load_tables(spark, tables_dir))


def overdue_patients_called(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly alive patients called per unit."""
    return _overdue.overdue_patients_called(load_tables(spark, tables_dir))


def overdue_returned_to_care(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly alive patients who returned within 15 days of their first call, per unit."""
    return _overdue.overdue_returned_to_care(load_tables(spark, tables_dir))


def cohort_patient_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration quarter and status at the end of the cohort interval per patient."""
    return _cohort.cohort_patient_details(load_tables(spark, tables_dir))


def cohort_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly registration cohorts per unit by status."""
    return _cohort.cohort_status_counts(load_tables(spark, tables_dir))


def reading_bp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control status of every blood-pressure reading."""
    return _readings.reading_bp_status(load_tables(spark, tables_dir))


def reading_sugar_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control band of every blood-sugar reading."""
    return _readings.reading_sugar_status(load_tables(spark, tables_dir))


def htn_relevant_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters that count as hypertension visits."""
    return _readings.htn_relevant_encounters(load_tables(spark, tables_dir))


def dm_relevant_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters that count as diabetes visits."""
    return _readings.dm_relevant_encounters(load_tables(spark, tables_dir))


def contactable_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients that can be phoned."""
    return _readings.contactable_patients(load_tables(spark, tables_dir))


def apply_death_calls(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mark patients dead from death-notification calls and write the updated patient table.

    Returns (patient_id, patient_status, death_date) read back from the written table.
    """
    t = load_tables(spark, tables_dir)
    store = TableStore(spark, output_dir or new_run_dir(spark, "apply_death_calls"))
    path = store.write("patients", _patients.apply_death_calls(t.patients, t.call_results))
    return spark.read.parquet(path).select("patient_id", "patient_status", "death_date")


def org_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit with each of its ancestors (itself included)."""
    return _hier.org_lineage(load_tables(spark, tables_dir))


def org_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit with each unit below it (itself included)."""
    return _hier.org_descendants(load_tables(spark, tables_dir))


def org_unit_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit's place in the tree and the range of places below it."""
    return _hier.org_unit_intervals(load_tables(spark, tables_dir))


def org_ancestor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ancestor names at levels 1-6 per unit."""
    return _hier.org_ancestor_names(load_tables(spark, tables_dir))


def org_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path of names from the top down per unit."""
    return _hier.org_breadcrumbs(load_tables(spark, tables_dir))


def org_drill_urls(spark: SparkSession, tables_dir: str, url_prefix: str = "/d/drilldown?") -> DataFrame:
    """Drill-down link per unit."""
    return _hier.org_drill_urls(load_tables(spark, tables_dir), url_prefix)


def org_child_level_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption of the level below each unit."""
    return _hier.org_child_level_names(load_tables(spark, tables_dir))


def org_hierarchy_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycles, units not reaching a root, bad levels and missing parents."""
    return _hier.org_hierarchy_issues(load_tables(spark, tables_dir))


def ambiguous_org_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit names held by more than one unit."""
    return _hier.ambiguous_org_names(load_tables(spark, tables_dir))


def registrations_by_ancestor(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Registrations rolled up to every unit of the hierarchy."""
    return _rollups.registrations_by_ancestor(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def htn_indicators_by_ancestor(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hypertension cascade rolled up to every unit of the hierarchy."""
    return _rollups.htn_indicators_by_ancestor(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def dm_indicators_by_ancestor(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Diabetes counts rolled up to every unit of the hierarchy."""
    return _rollups.dm_indicators_by_ancestor(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def overdue_by_ancestor(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Overdue, called and returned counts rolled up to every unit of the hierarchy."""
    return _rollups.overdue_by_ancestor(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def user_facility_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility slug named by each user's facility-view team."""
    return _access.user_facility_slug(load_tables(spark, tables_dir))


def user_facility_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility unit id matching each user's slug (text, '' if none)."""
    return _access.user_facility_id(load_tables(spark, tables_dir))


def user_is_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each user sees every facility."""
    return _access.user_is_global(load_tables(spark, tables_dir))


def user_access_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient-level, charts-only or no facility access per user."""
    return _access.user_access_level(load_tables(spark, tables_dir))


def user_landing_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own facility or global landing scope per user."""
    return _access.user_landing_scope(load_tables(spark, tables_dir))


def user_visible_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each user may see."""
    return _access.user_visible_units(load_tables(spark, tables_dir))


def user_scoped_overdue_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue list rows each permitted user may see."""
    return _access.user_scoped_overdue_patients(load_tables(spark, tables_dir))


def clean_line_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank uploaded line-list row, validated and typed."""
    rows = _line_list.clean_rows(load_tables(spark, tables_dir).line_list)
    return rows.select(*_line_list.CLEAN_COLUMNS)


def ingest_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, blank rows, rejects and accepted rows per delivery."""
    return _line_list.audit_by_file(load_tables(spark, tables_dir).line_list)


def line_list_org_units(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Units named by accepted line-list rows, matched to stored units; new ones are added to the written unit table."""
    t = load_tables(spark, tables_dir)
    store = TableStore(spark, output_dir or new_run_dir(spark, "line_list_org_units"))
    units = spark.read.parquet(store.write("line_list_org_units", _ingest.line_list_org_units(t)))
    store.write("org_units", _ingest.merged_org_units(units, t.org_units)[0])
    return units


def line_list_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients after upserting accepted line-list rows (death calls applied)."""
    return _ingest.line_list_patients(load_tables(spark, tables_dir))


def line_list_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters after upserting accepted line-list rows."""
    return _ingest.line_list_encounters(load_tables(spark, tables_dir))


def line_list_blood_pressures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood pressures after upserting accepted line-list rows."""
    return _ingest.line_list_blood_pressures(load_tables(spark, tables_dir))


def line_list_blood_sugars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood sugars after upserting accepted line-list rows."""
    return _ingest.line_list_blood_sugars(load_tables(spark, tables_dir))


def line_list_scheduled_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled visits after inserting accepted line-list rows."""
    return _ingest.line_list_scheduled_visits(load_tables(spark, tables_dir))


def line_list_call_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call results after upserting accepted line-list rows."""
    return _ingest.line_list_call_results(load_tables(spark, tables_dir))


def line_list_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine refused line-list rows (written as a table) and return them."""
    store = TableStore(spark, output_dir or new_run_dir(spark, "line_list_rejects"))
    path = store.write("line_list_rejects", _line_list.rejected_rows(load_tables(spark, tables_dir).line_list))
    return spark.read.parquet(path)


def ingest_line_list(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole batch ingestion of the line list into the clinical tables.

    Writes quarantine, audit and the seven tables as new versions in the store
    at ``output_dir`` (a fresh folder by default) and returns their row counts.
    """
    t = load_tables(spark, tables_dir)
    store = TableStore(spark, output_dir or new_run_dir(spark, "ingest_line_list"))
    frames = _ingest.run_ingest(t, t.line_list, store)
    return _ingest.frame_counts(frames)


def visit_list_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One patient per record number of the multi-visit export."""
    return _visits.visit_list_patients(load_tables(spark, tables_dir))


def visit_list_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated visits exploded from the multi-visit export."""
    return _visits.visit_list_visits(load_tables(spark, tables_dir))


def export_normalised_csvs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four normalised CSV folders; returns their data row counts."""
    folder = output_dir or new_run_dir(spark, "export_normalised_csvs")
    paths = _csv.export_normalised_csvs(load_tables(spark, tables_dir), folder)
    return _csv.csv_counts(spark, paths)


def _csv_sources(spark: SparkSession, t, output_dir: str | None, job: str):
    folder = output_dir or new_run_dir(spark, job)
    paths = _csv.export_normalised_csvs(t, f"{folder}/csv")
    return folder, _csv.read_back(spark, paths)


def csv_merge_patients(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Patients after upserting the normalised patient CSV (written as a table)."""
    t = load_tables(spark, tables_dir)
    folder, src = _csv_sources(spark, t, output_dir, "csv_merge_patients")
    store = TableStore(spark, f"{folder}/tables")
    store.write("ambiguous_unit_names", _hier.ambiguous_org_names(t))
    path = store.write("patients", _csv.merge_csv_patients(src["patients"], t.patients, t.org_units))
    return spark.read.parquet(path).select("patient_id", "patient_status", "registration_date", "death_date", "org_unit_id")


def csv_merge_encounters(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Encounters after upserting the normalised encounter CSV (written as a table)."""
    t = load_tables(spark, tables_dir)
    folder, src = _csv_sources(spark, t, output_dir, "csv_merge_encounters")
    store = TableStore(spark, f"{folder}/tables")
    path = store.write("encounters", _csv.merge_csv_encounters(src["encounters"], t.encounters, t.org_units))
    return spark.read.parquet(path).select("patient_id", "encounter_date", "org_unit_id")


def _csv_readings(spark: SparkSession, tables_dir: str, output_dir: str | None, kind: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    folder, src = _csv_sources(spark, t, output_dir, f"csv_load_{kind}")
    store = TableStore(spark, f"{folder}/tables")
    store.write("encounters", _csv.merge_csv_encounters(src["encounters"], t.encounters, t.org_units))
    encounters = store.read("encounters")
    if kind == "blood_pressures":
        cols = ("systolic_bp", "diastolic_bp")
        loaded = _csv.load_blood_pressures(src["blood_pressures"], t.blood_pressures, encounters)
        stored = t.blood_pressures
    else:
        cols = ("blood_sugar_type", "blood_sugar_value")
        loaded = _csv.load_blood_sugars(src["blood_sugars"], t.blood_sugars, encounters)
        stored = t.blood_sugars
    report = store.write(f"{kind}_load_report", loaded)
    store.write(kind, _csv.append_readings(stored, spark.read.parquet(report), cols))
    return spark.read.parquet(report).select("patient_id", "encounter_date", *cols, "status")


def csv_load_blood_pressures(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Blood pressures from the normalised CSV attached to encounters, with conflicts reported."""
    return _csv_readings(spark, tables_dir, output_dir, "blood_pressures")


def csv_load_blood_sugars(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Blood sugars from the normalised CSV attached to encounters, with conflicts reported."""
    return _csv_readings(spark, tables_dir, output_dir, "blood_sugars")


def load_normalised_csvs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole bulk load through normalised CSVs; row counts and rows added per table."""
    t = load_tables(spark, tables_dir)
    folder = output_dir or new_run_dir(spark, "load_normalised_csvs")
    return _csv.run_csv_load(t, TableStore(spark, f"{folder}/tables"), f"{folder}/csv")


def load_supplied_csvs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole bulk load of supplied CSV files; every visit with its patient and readings afterwards."""
    store = TableStore(spark, output_dir or new_run_dir(spark, "load_supplied_csvs"))
    return _supplied.load_supplied_csvs(load_tables(spark, tables_dir), store)


def publish_indicator_tables(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None
) -> DataFrame:
    """Publish every monthly and patient-level view for ``as_of``; row counts per view and month."""
    t = load_tables(spark, tables_dir)
    pubs, folder = _publish.publish(t, resolve_as_of(spark, as_of), output_dir or new_run_dir(spark, "publications"))
    return _publish.publication_counts(pubs, folder)


def affected_indicator_months(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """(view, month) pairs that applying the line list can change."""
    t = load_tables(spark, tables_dir)
    return _publish.affected_months(t, t.line_list, resolve_as_of(spark, as_of))


def refresh_indicators_incremental(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None
) -> DataFrame:
    """Publish for the stored tables, then refresh with the line list's deliveries.

    With ``output_dir`` naming an existing publication root, only the refresh runs.
    """
    t = load_tables(spark, tables_dir)
    day = resolve_as_of(spark, as_of)
    root = output_dir or new_run_dir(spark, "publications")
    pubs = _publish.Publications(spark, root)
    if pubs.current() is None:
        _publish.publish(t, day, root)
    pubs, folder = _publish.refresh(t, t.line_list, day, root)
    return _publish.publication_counts(pubs, folder)


def reset_clinical_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Empty the seven clinical and unit tables (same schemas) as new versions; row counts."""
    t = load_tables(spark, tables_dir)
    store = TableStore(spark, output_dir or new_run_dir(spark, "reset_clinical_tables"))
    paths = {name: store.write(name, spark.createDataFrame([], t.get(name).schema)) for name in _ingest.CLINICAL_ORDER}
    return _ingest.table_counts(spark, paths)


def dm_indicator_measures(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """All diabetes measures per month and unit in one row."""
    return _dm.dm_indicator_measures(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def cohort_status_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly cohort status percentages per unit."""
    return _cohort.cohort_status_rates(load_tables(spark, tables_dir))


def read_uploaded_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of uploaded sheets as line-list columns, each sheet read by its own header row."""
    return _sheets.sheet_table(load_tables(spark, tables_dir).sheet_rows)


def sync_hierarchy_levels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The stored level table with the names of the line-list levels brought up to date (written as a table)."""
    store = TableStore(spark, output_dir or new_run_dir(spark, "sync_hierarchy_levels"))
    levels = sync_levels(load_tables(spark, tables_dir).hierarchy_levels, configured_levels(spark))
    return spark.read.parquet(store.write("hierarchy_levels", levels.withColumn("level", levels["level"].cast("long"))))


def _stream(spark: SparkSession, tables_dir: str, table: str, output_dir: str | None, job: str) -> TableStore:
    """Apply what has arrived in a table's folder since the last run with the same ``output_dir``."""
    root = output_dir or new_run_dir(spark, job)
    t = load_tables(spark, tables_dir)
    arriving = f"{tables_dir}/{table}.parquet*"  # as a pattern, the table may be one file or a folder of files
    start_line_list_stream(spark, arriving, t, f"{root}/tables", f"{root}/checkpoint", table).awaitTermination()
    return TableStore(spark, f"{root}/tables")


def stream_ingest_line_list(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingestion of the line list as a file stream; row counts of the clinical tables."""
    store = _stream(spark, tables_dir, "line_list", output_dir, "stream_ingest_line_list")
    return _ingest.frame_counts({name: store.read(name) for name in _ingest.CLINICAL_ORDER})


def stream_uploaded_sheets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingestion of uploaded sheets as a file stream; every visit with its unit path and readings."""
    store = _stream(spark, tables_dir, "sheet_rows", output_dir, "stream_uploaded_sheets")
    return _ingest.visits_with_readings(store)


def overdue_patients_days_overdue(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The overdue list with the days since the missed scheduled visit."""
    return _overdue.overdue_patients_days_overdue(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def facility_access_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities that each user may see, with or without patient lists."""
    return _access.facility_access_grants(load_tables(spark, tables_dir))


def facility_monthly_uploads(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Uploads per facility and month, silent months included."""
    return _uploads.facility_monthly_uploads(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def patient_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids whose uploaded rows describe different people."""
    return _uploads.patient_identity_conflicts(load_tables(spark, tables_dir))


def anonymise_line_list(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """A shareable copy of the line lists: people and facilities replaced consistently; the columns that name a row first."""
    copy = _anonymise.anonymise_line_list(load_tables(spark, tables_dir).line_list, key)
    first = ["source_file", "row_no", "uploaded_at"]
    return copy.select(*first, *(c for c in copy.columns if c not in first))


def line_list_cell_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and readings in accepted line-list rows that ingestion loses or misreads."""
    return _uploads.line_list_cell_errors(load_tables(spark, tables_dir))


def late_visit_estimates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Visits per district and month, with the number to expect once late line lists are in."""
    return _uploads.late_visit_estimates(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))


def recover_patient_ids(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The patients behind uploaded rows without a usable id; the line list with recovered ids is written as a table."""
    store = TableStore(spark, output_dir or new_run_dir(spark, "recover_patient_ids"))
    rows = spark.read.parquet(store.write("line_list", _recover.with_recovered_ids(load_tables(spark, tables_dir))))
    return rows.where("candidates is not null").select("source_file", "row_no", "uploaded_at", "candidates", "recovered_id")


def withdraw_uploads(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2026, 10, 1),
    end: dt.date = dt.date(2026, 11, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Visits that change when the line lists uploaded from ``start`` until before ``end`` are taken back; writes all tables."""
    store = TableStore(spark, output_dir or new_run_dir(spark, "withdraw_uploads"))
    return _withdraw.withdraw_uploads(load_tables(spark, tables_dir), start, end, store)


def stream_uncontrolled_episodes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each patient's episodes of uncontrolled blood pressure, kept current as line lists arrive."""
    root = output_dir or new_run_dir(spark, "stream_uncontrolled_episodes")
    arriving = f"{tables_dir}/line_list.parquet*"  # as a pattern, the table may be one file or a folder of files
    start_episode_stream(spark, arriving, load_tables(spark, tables_dir), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return TableStore(spark, f"{root}/tables").read(EPISODES)


def dropout_risk(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """How likely each patient under care is to stay away for the three months from ``as_of``.

    By default that is the quarter of the reporting date, for which facilities plan their calls.
    """
    if as_of is None:
        day = resolve_as_of(spark)
        as_of = day.replace(month=day.month - (day.month - 1) % 3, day=1)
    return _dropout.dropout_risk(load_tables(spark, tables_dir), resolve_as_of(spark, as_of))
