"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, scans pruned."""

from __future__ import annotations

import datetime as dt

import pytest

from carecohort import jobs
from carecohort.plans.ingest import encounter_writes, merge_readings, stage_rows
from carecohort.plans.line_list import typed_rows
from carecohort.plans.publish import compute_sums, only_patients, with_staged_events
from carecohort.tables import load_tables

AS_OF = "2026-12-15"
MONTHLY = (
    "patients_registered", "patients_under_care", "patients_category", "blood_sugar_controlled", "dm_bp_control",
    "dm_patients_under_care", "overdue_start_of_month", "latest_bp_asof", "patient_month_snapshot",
)
UNDATED = ("overdue_patients", "overdue_returned_to_care", "cohort_status_counts", "clean_line_list", "visit_list_visits",
           "line_list_patients", "line_list_encounters", "user_scoped_overdue_patients")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MONTHLY + UNDATED)
def test_no_nested_loop_cartesian_or_python(spark, sf0001, name):
    fn = getattr(jobs, name)
    df = fn(spark, sf0001, AS_OF) if name in MONTHLY else fn(spark, sf0001)
    text = plan_text(df)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, (name, bad)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.patients_registered(spark, sf0001, AS_OF))
    assert "patient_name" not in text and "phone_number" not in text
    assert "systolic_bp" not in text  # existence of a reading needs only its encounter id


def test_patients_are_never_broadcast_to_calls(spark, sf0001):
    for job in (jobs.overdue_returned_to_care, jobs.overdue_patients_called):
        assert "Broadcast" not in plan_text(job(spark, sf0001))


def test_a_publication_does_not_broadcast_patients(spark, sf0001, tmp_path):
    sums = compute_sums(with_staged_events(load_tables(spark, sf0001), str(tmp_path)), dt.date.fromisoformat(AS_OF))
    for name in ("under_care", "category", "diabetes_under_care"):
        assert "BroadcastHashJoin" not in plan_text(sums[name]), name


def test_readings_are_merged_without_broadcasting_encounters(spark, sf0001):
    t = load_tables(spark, sf0001)
    values = ("systolic_bp", "diastolic_bp")
    merged = merge_readings(
        encounter_writes(stage_rows(t.line_list)), t.blood_pressures, t.encounters, "writes_bp", ("systolic", "diastolic"), values
    )
    assert "SortMergeJoin [encounter_id" in plan_text(merged)


def test_dates_are_parsed_by_one_expression(spark, sf0001):
    # written out for every date column, the code of the whole stage is too long to be compiled
    text = typed_rows(load_tables(spark, sf0001).line_list)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("M/d/yyyy") == 1
