"""Set-wise line-list ingestion against the row-at-a-time model, plus reruns and streaming."""

from __future__ import annotations

import os
import shutil
import tempfile
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from carecohort import jobs
from carecohort.plans import ingest as ing
from carecohort.plans.ingest import CLINICAL_ORDER, run_ingest
from carecohort.sources.store import TableStore
from carecohort.streaming.line_list_stream import start_line_list_stream
from carecohort.tables import load_tables
from tests.line_list_model import ingest as model_ingest

TABLES = ("org_units", "patients", "encounters", "blood_pressures", "blood_sugars", "scheduled_visits", "call_results", "line_list")


def load_py(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES}


def num(v):
    return None if v is None else round(float(Decimal(v)), 6)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    folder = f"{root}/{request.param}"
    py = load_py(folder)
    return folder, model_ingest(py["line_list"], py)


def test_patients(spark, case):
    folder, want = case
    got = {r.patient_id: r for r in jobs.line_list_patients(spark, folder).collect()}
    assert set(got) == set(want["patients"])
    for pid, p in want["patients"].items():
        g = got[pid]
        assert (g.patient_name, g.gender, g.phone_number, g.patient_status, g.registration_date, g.birth_date, g.death_date, g.org_path) == (
            p["patient_name"], p["gender"], p["phone_number"], p["patient_status"], p["registration_date"],
            p["birth_date"], p["death_date"], p["org_path"],
        ), pid


def test_encounters(spark, case):
    folder, want = case
    got = {(r.patient_id, r.encounter_date): r.org_path for r in jobs.line_list_encounters(spark, folder).collect()}
    assert got == want["encounters"]


def test_readings(spark, case):
    folder, want = case
    bp = {(r.patient_id, r.encounter_date): (num(r.systolic_bp), num(r.diastolic_bp)) for r in jobs.line_list_blood_pressures(spark, folder).collect()}
    assert bp == {k: (num(a), num(b)) for k, (a, b) in want["blood_pressures"].items()}
    sg = {(r.patient_id, r.encounter_date): (r.blood_sugar_type, num(r.blood_sugar_value)) for r in jobs.line_list_blood_sugars(spark, folder).collect()}
    assert sg == {k: (a, num(b)) for k, (a, b) in want["blood_sugars"].items()}


def test_schedules_and_calls(spark, case):
    folder, want = case
    sched = {(r.patient_id, r.scheduled_date): r.org_path for r in jobs.line_list_scheduled_visits(spark, folder).collect()}
    assert sched == want["scheduled_visits"]
    calls = {(r.patient_id, r.call_date): [r.result_type, r.removed_reason, r.org_path] for r in jobs.line_list_call_results(spark, folder).collect()}
    assert calls == want["call_results"]


def test_audit_adds_up(spark, case):
    folder, _ = case
    for r in jobs.ingest_audit_by_file(spark, folder).collect():
        assert r.rows == r.blank_rows + r.rejected_no_registration + r.rejected_bad_patient_id + r.accepted


def _snapshot(store: TableStore) -> dict[str, list]:
    out = {}
    for name in CLINICAL_ORDER:
        df = store.read(name)
        out[name] = sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)
    return out


def test_rerun_leaves_the_same_tables(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="rerun-", dir=scratch_dir))
    run_ingest(t, t.line_list, store)
    first = _snapshot(store)
    run_ingest(t, t.line_list, store)
    assert _snapshot(store) == first


def test_stream_equals_batch_after_a_restart(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    batch = TableStore(spark, f"{work}/batch")
    run_ingest(t, t.line_list, batch)

    staging = f"{work}/staging"
    t.line_list.repartitionByRange(4, "uploaded_at", "source_file").write.parquet(staging)
    parts = sorted(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    uploads = f"{work}/uploads"
    os.makedirs(uploads)
    start = time.time() - 1000

    def arrive(names, first):
        for i, name in enumerate(names, first):
            dst = f"{uploads}/upload-{i:03d}.parquet"
            shutil.copyfile(f"{staging}/{name}", dst)
            os.utime(dst, (start + i, start + i))

    arrive(parts[:1], 0)
    start_line_list_stream(spark, uploads, t, f"{work}/stream", f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    arrive(parts[1:], 1)  # the stream stopped; more files arrive; it restarts from its checkpoint
    start_line_list_stream(spark, uploads, t, f"{work}/stream", f"{work}/checkpoint", max_files_per_trigger=2).awaitTermination()
    assert _snapshot(TableStore(spark, f"{work}/stream")) == _snapshot(batch)


def test_new_ids_are_stable_and_disjoint_from_serials(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, p string")
    ids = [r[0] for r in df.select(ing.new_id("k", "p")).collect()]
    assert all(i >= 2**62 for i in ids) and len(set(ids)) == 2
    assert ids == [r[0] for r in df.select(ing.new_id("k", "p")).collect()]


def test_a_small_load_rewrites_only_its_buckets(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="buckets-", dir=scratch_dir))
    first_rows = t.line_list.filter("uploaded_at < '2024-01-01'")
    run_ingest(t, first_rows, store)
    before = dict(map(tuple, store._manifest(store.current_path("encounters"))["parts"]))
    one_file = t.line_list.select("source_file").filter("uploaded_at >= '2024-01-01'").first()[0]
    small = t.line_list.filter(t.line_list.source_file == one_file)
    run_ingest(t, small, store)
    after = dict(map(tuple, store._manifest(store.current_path("encounters"))["parts"]))
    kept = [b for b in after if before.get(b) == after[b]]
    assert kept and len(kept) < len(after)  # most buckets are carried over, the touched ones rewritten
    # and the tables equal a load of both parts in one go
    together = TableStore(spark, tempfile.mkdtemp(prefix="together-", dir=scratch_dir))
    run_ingest(t, first_rows.unionByName(small), together)
    assert _snapshot(store) == _snapshot(together)


def test_stored_visits_are_not_shuffled_by_unit(spark, sf0001):
    plan = jobs.line_list_encounters(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    by_unit = [line for line in plan.splitlines() if "Join" in line and "org_unit_id" in line]
    assert by_unit and all("BroadcastHashJoin" in line for line in by_unit)


def test_new_units_are_written(spark, sf0001, scratch_dir):
    out = tempfile.mkdtemp(prefix="units-", dir=scratch_dir)
    units = jobs.line_list_org_units(spark, sf0001, out).collect()
    stored = {r["id"] for r in load_tables(spark, sf0001).org_units.collect()}
    written = {r["id"]: r for r in TableStore(spark, out).read("org_units").collect()}
    new = {r["name"] for r in units if r["existing_id"] is None}
    assert stored <= set(written) and {written[i]["name"] for i in set(written) - stored} == new
