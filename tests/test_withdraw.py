"""Withdrawn uploads leave the tables as if they had never come."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from carecohort.plans.ingest import run_ingest, stage_rows, visits_with_readings
from carecohort.plans.withdraw import withdraw_uploads
from carecohort.sources.line_list import as_line_list
from carecohort.sources.store import TableStore
from carecohort.tables import load_tables

START, END = dt.date(2026, 9, 1), dt.date(2026, 11, 1)


def visits(store):
    return {(r.patient_id, r.encounter_date): tuple(r)[2:] for r in visits_with_readings(store).collect()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_tables_and_changes_equal_a_load_without_the_uploads(spark, sf0001):
    t, new = load_tables(spark, sf0001), lambda: TableStore(spark, tempfile.mkdtemp(prefix="withdraw-"))
    everything, without, store = new(), new(), new()
    uploads = as_line_list(t.line_list)
    run_ingest(t, uploads, everything)
    run_ingest(t, uploads.where(~F.col("uploaded_at").between(F.lit(START), F.lit(END) - F.expr("interval 1 microsecond"))), without)

    changes = {(r.patient_id, r.encounter_date): tuple(r)[2:] for r in withdraw_uploads(t, START, END, store).collect()}
    before, after = visits(everything), visits(without)
    want = {k: ("changed", *after[k]) if k in after else ("removed", *[None] * 5) for k, v in before.items() if after.get(k) != v}
    assert changes == want and {c[0] for c in want.values()} == {"removed", "changed"}
    for name in ("patients", "call_results", "scheduled_visits", "org_units", "line_list_rejects", "ingest_audit"):
        assert rows(store.read(name)) == rows(without.read(name)), name
    assert visits(store) == after
    # the withdrawn rows are read from their own table, not parsed again for every comparison
    assert store.read("withdrawn_rows").count() == stage_rows(uploads).count() - store.read("staged_rows").count()
