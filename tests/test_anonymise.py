"""The shareable line list: nothing original left, rows still line up, same audit."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carecohort.functions.text import patient_key
from carecohort.plans import anonymise
from carecohort.plans.line_list import audit_by_file
from carecohort.tables import load_tables

REPLACED = ("source_file", "nik", "nama_pasien", "no_telp", *anonymise.UNIT_COLUMNS)


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return load_tables(spark, odd_dir).line_list.limit(6000).checkpoint()


@pytest.mark.parametrize("small", [500_000, 3])
def test_rows_line_up_and_no_original_is_left(spark, raw, monkeypatch, small):
    monkeypatch.setattr(anonymise, "BROADCAST_ROWS", small)
    monkeypatch.setattr(anonymise, "FREQUENT", 100)
    got = anonymise.anonymise_line_list(raw, key="made up for the test")
    assert got.columns == raw.columns
    kept = [c for c in raw.columns if c not in (*REPLACED, "no_rm_lama")]
    assert Counter(map(tuple, got.select(kept).collect())) == Counter(map(tuple, raw.select(kept).collect()))
    originals = {r[c] for r in raw.select(*REPLACED).distinct().collect() for c in REPLACED if r[c]}
    assert not originals & {r[c] for r in got.select(*REPLACED).collect() for c in REPLACED}
    assert got.where("no_rm_lama is not null").count() == 0

    # how often each combination of values occurs is the same, whatever the values are called
    for columns in [(c,) for c in REPLACED if c != "nik"] + [anonymise.UNIT_COLUMNS, ("nama_pasien", "no_telp", "source_file")]:
        sizes = lambda df: Counter(r["count"] for r in df.groupBy(*columns).count().collect())
        assert sizes(got) == sizes(raw), columns
    by_id = lambda df: Counter(r["count"] for r in df.groupBy(patient_key("nik").alias("id")).count().collect())
    assert by_id(got) == by_id(raw)
    audit = lambda df: Counter(tuple(r)[1:] for r in audit_by_file(df).collect())
    assert audit(got) == audit(raw)


def test_nothing_and_blank_values_stay(spark, raw):
    assert anonymise.anonymise_line_list(raw.where("false")).count() == 0
    got = anonymise.anonymise_line_list(raw)
    for column in ("nama_pasien", "no_telp", *anonymise.UNIT_COLUMNS):
        for blank in (f"{column} is null", f"{column} = ''"):
            assert got.where(blank).count() == raw.where(blank).count()
    assert got.where("nik is null").count() == raw.where("nik is null").count()


def test_patient_ids_and_phone_numbers_are_replaced_without_moving_rows(spark, raw, monkeypatch):
    monkeypatch.setattr(anonymise, "BROADCAST_ROWS", 0)
    out = anonymise.with_codes(raw, "nik", patient_key("nik").cast("string"), "made up for the test")
    plan = anonymise.with_codes(out, "no_telp", F.col("no_telp"), "made up for the test")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_different_numbers_never_share_a_code(spark):
    rows = spark.range(40).select(F.col("id").cast("string").alias("no_telp"))
    # of 40 values on 1024 codes, two share one in every second attempt
    for key in ("a", "b", "c", "d", "e"):
        assert anonymise.with_codes(rows, "no_telp", F.col("no_telp"), key, bits=10).distinct().count() == 40
