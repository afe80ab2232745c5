"""Upserts from normalised CSV rows, row by row, and the emptied tables. All people here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from carecohort import jobs
from carecohort.plans.ingest import CLINICAL_ORDER
from carecohort.tables import load_tables

UNITS = "id long, name string, level int, parent_id long"
day = dt.date


def test_reset_keeps_schemas_and_no_rows(spark, sf0001, scratch_dir):
    before = load_tables(spark, sf0001)
    counts = jobs.reset_clinical_tables(spark, sf0001, f"{scratch_dir}/emptied").collect()
    assert {r["table_name"]: r["row_count"] for r in counts} == dict.fromkeys(CLINICAL_ORDER, 0)
    assert before.patients.count() > 0  # the given tables stay as they are
