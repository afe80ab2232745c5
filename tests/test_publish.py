"""Publication and incremental refresh: a refreshed publication equals a full one."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carecohort.functions.text import is_death_call
from carecohort.plans import publish as pub
from carecohort.plans.ingest import CLINICAL_ORDER, run_ingest, stage_rows
from carecohort.sources.store import TableStore
from carecohort.tables import load_tables

AS_OF = dt.date(2026, 12, 15)


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def test_refresh_equals_full_publication(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="pub-", dir=scratch_dir)
    pubs, first = pub.publish(t, AS_OF, root)
    before = {name: rows(pubs.read(first, name)) for name in ("patients_registered", "overdue_patients")}
    assert before["patients_registered"] == rows(pub.compute_views(t, AS_OF)["patients_registered"])

    # deliveries arrive in two parts, each followed by a refresh
    lo, hi = t.line_list.agg(F.min("uploaded_at"), F.max("uploaded_at")).first()
    early = t.line_list.filter(F.col("uploaded_at") <= F.lit(lo + (hi - lo) / 2))
    pubs, second = pub.refresh(t, early, AS_OF, root)
    pubs, third = pub.refresh(t, t.line_list, AS_OF, root)
    assert first != second != third

    store = TableStore(spark, f"{root}/tables")
    after = t.replace(**{n: store.read(n) for n in CLINICAL_ORDER})
    full = pub.compute_views(pub.with_staged_events(after, f"{root}/_staged"), AS_OF)
    for name in pub.MONTHLY_VIEWS + pub.PATIENT_VIEWS:
        assert rows(pubs.read(third, name)) == rows(full[name]), name

    # nothing new: the publication stays as it is
    again_pubs, again = pub.refresh(t, t.line_list, AS_OF, root)
    assert again == third


def test_refresh_reads_no_events_of_untouched_patients(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="pub-", dir=scratch_dir)
    pub.publish(t, AS_OF, root)
    one_file = t.line_list.agg(F.min("source_file")).first()[0]
    upload = t.line_list.filter(F.col("source_file") == one_file)
    ids = stage_rows(upload).select("patient_id").distinct()
    calls = t.call_results.filter(is_death_call("result_type", "removed_reason")).select("patient_id")
    # without the events of all others, a refresh that needed them would lose their counts
    gone = pub.only_patients(t, ids.union(calls).distinct()).replace(patients=t.patients)
    pubs, folder = pub.refresh(gone, upload, AS_OF, root)

    other = tempfile.mkdtemp(prefix="full-", dir=scratch_dir)
    after = t.replace(**run_ingest(t, upload, TableStore(spark, other)))
    full = pub.compute_views(pub.with_staged_events(after, f"{other}/_staged"), AS_OF)
    for name in pub.MONTHLY_VIEWS + pub.PATIENT_VIEWS:
        assert rows(pubs.read(folder, name)) == rows(full[name]), name


def test_affected_months_begin_with_the_earliest_event(spark, sf0001):
    t = load_tables(spark, sf0001)
    # one made-up row of a new patient
    row = {"source_file": "made-up.xlsx", "row_no": 1, "uploaded_at": dt.datetime(2026, 3, 1), "wilayah": "R", "puskesmas": "F",
           "nik": "3100000000009999", "nama_pasien": "Made Up", "tanggal_pendaftaran": "10-02-2026", "kunjungan_terakhir": "12-02-2026",
           "sistole": "150", "diastole": "95"}
    upload = spark.createDataFrame([tuple(row.get(c) for c in t.line_list.columns)], t.line_list.schema)
    got = pub.affected_months(t, upload, AS_OF).filter("view_name = 'patients_category'").agg(F.min("ref_month"), F.count("*")).first()
    assert tuple(got) == (dt.date(2026, 2, 1), 11)
