"""Each job against its SQL statement (the naive calendar x events form) in DuckDB."""

from __future__ import annotations

import inspect

import pytest

from carecohort import jobs
from carecohort.oracle import oracle_queries
from tests.compare import diff

AS_OF = "2026-12-15"
STATEMENTS = oracle_queries(AS_OF)


def run(spark, name: str, folder: str):
    fn = getattr(jobs, name)
    if "as_of" in inspect.signature(fn).parameters:
        return fn(spark, folder, AS_OF)
    return fn(spark, folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_small_tables(spark, sf0001, name):
    assert diff(run(spark, name, sf0001), STATEMENTS[name], sf0001) == ""


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert diff(run(spark, name, odd_dir), STATEMENTS[name], odd_dir) == ""


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
