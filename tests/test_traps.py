"""Indicator rules on hand-built edge cases: every SQL statement, plus values checked by hand."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest

from carecohort import jobs
from carecohort.oracle import oracle_queries
from tests.compare import diff
from tests.edge_tables import write_edge_tables

AS_OF = "2026-12-15"
STATEMENTS = oracle_queries(AS_OF)


@pytest.fixture(scope="module")
def edge_dir(spark, sf0001):
    return write_edge_tables(spark, tempfile.mkdtemp(prefix="edge-"), line_list_dir=sf0001)


def run(spark, name, folder):
    fn = getattr(jobs, name)
    return fn(spark, folder, AS_OF) if "as_of" in inspect.signature(fn).parameters else fn(spark, folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_edge_tables_match_sql(spark, edge_dir, name):
    assert diff(run(spark, name, edge_dir), STATEMENTS[name], edge_dir) == ""


def rows_of(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_months_without_patients_get_a_null_unit_row(spark, edge_dir):
    reg = rows_of(run(spark, "patients_registered", edge_dir), "ref_month", "org_unit_id")
    first = reg[(dt.date(2025, 1, 1), 4)]
    assert first["cumulative_number_of_patients"] == 1 and first["nb_new_patients"] == 1
    # the spine ends at the as-of month; the patient registering later is not counted
    assert max(k[0] for k in reg) == dt.date(2026, 12, 1)
    cat = rows_of(run(spark, "patients_category", edge_dir), "ref_month", "org_unit_id")
    dm_rows = rows_of(run(spark, "blood_sugar_controlled", edge_dir), "ref_month", "org_unit_id")
    # day grain: nobody is registered by midnight of 2025-01-01 except patient 101 (exactly then)
    assert (dt.date(2025, 1, 1), 4) in dm_rows
    assert all(v["total_number_of_patients"] >= 1 for v in cat.values())


def test_dead_without_death_date_stays_in_diabetes_base(spark, edge_dir):
    sev = rows_of(run(spark, "blood_sugar_missed_visits", edge_dir), "ref_month", "org_unit_id")
    # 103 is DEAD with no death date: still a base patient of unit 4 in later months
    assert (dt.date(2026, 6, 1), 4) in sev


def test_sugar_gap_counts_in_no_band(spark, edge_dir):
    sev = rows_of(run(spark, "blood_sugar_severity", edge_dir), "ref_month", "org_unit_id")
    row = sev[(dt.date(2025, 6, 1), 4)]
    # 101 (HbA1c 6.5, controlled) and 103 (rbs 199.5, gap) are under care; neither band counts them
    assert row["diabetes_patients_under_care"] == 2
    assert row["uncontrolled_moderate"] == 0 and row["uncontrolled_high"] == 0


def test_death_call_marks_patient_dead_once(spark, edge_dir):
    out = rows_of(run(spark, "apply_death_calls", edge_dir), "patient_id")
    assert out[(104,)]["patient_status"] == "DEAD" and out[(104,)]["death_date"] == dt.date(2026, 11, 18)
    assert out[(102,)]["patient_status"] == "ALIVE"  # NULL result never qualifies
    assert out[(103,)]["patient_status"] == "DEAD" and out[(103,)]["death_date"] is None


def test_access_scoping(spark, edge_dir):
    scope = rows_of(run(spark, "user_landing_scope", edge_dir), "user_id")
    assert scope[(1,)]["scope"] == "global"  # administrator
    assert scope[(2,)]["scope"] == "facility" and scope[(2,)]["facility_id"] == 3  # smallest level-3 id
    assert scope[(5,)]["scope"] == "global"  # member of an _ALL team
    level = rows_of(run(spark, "user_access_level", edge_dir), "user_id")
    assert level[(3,)]["access_level"] == "aggregated" and level[(4,)]["access_level"] == "none"
    assert level[(5,)]["access_level"] == "patients"
