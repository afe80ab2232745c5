"""Column expressions on small rows that include odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carecohort.functions.dates import month_index, month_of_index, parse_text_date
from carecohort.functions.readings import bp_below, bp_status, clean_reading, sugar_status
from carecohort.functions.text import (
    facility_slug,
    is_contactable,
    is_death_call,
    mask_digits_but_last,
    normalise_call_result,
    patient_key,
    phone_digits,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_reading(spark):
    values = ["142", " 142 ", "142.0", "~142 mmHg", "120/80", "-5", "1.2.3", "", ".", "nan", None, "5.", ".5"]
    got = one_col(spark, values, clean_reading)
    want = [142, 142, 142, 142, 12080, 5, None, None, None, None, None, 5, Decimal("0.5")]
    assert [None if g is None else Decimal(g) for g in got] == [None if w is None else Decimal(w) for w in want]


def test_parse_text_date(spark):
    values = [
        "5-1-2024", "05-01-2024", " 05-01-2024 ", "2024-01-05", "2024-01-05 10:30:00", "01-31-2024",
        "1/31/2024", "31-02-2024", "25/12/2024", "45123", "", "NaN", None, "2024-1-5", "00-05-2024", "12-13-2024", "29-2-2023", "13-13-2024",
    ]
    got = one_col(spark, values, parse_text_date)
    d = dt.datetime
    want = [
        d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5, 10, 30), d(2024, 1, 31),
        d(2024, 1, 31), None, None, None, None, None, None, None, None, d(2024, 12, 13), None, None,
    ]
    assert got == want


def test_patient_key(spark):
    values = ["3201234567890123", " 3201234567890123.0 ", "3201.5", "", "nan", "-", "12345678901234567890", "0012", None]
    assert one_col(spark, values, patient_key) == [3201234567890123, 3201234567890123, None, None, None, None, None, 12, None]


def test_call_result_and_death_calls(spark):
    assert one_col(spark, ["Removed from overdue list", "agreed  to visit", "", None, " x"], normalise_call_result) == [
        "removed_from_overdue_list", "agreed__to_visit", None, None, "_x",
    ]
    df = spark.createDataFrame(
        [(" Removed_From_Overdue_List ", " Died"), ("removed_from_overdue_list", None), (None, "died"), ("died", "died")],
        "r string, why string",
    )
    assert [x[0] for x in df.select(is_death_call("r", "why")).collect()] == [True, False, False, False]


def test_phone_slug_mask(spark):
    assert one_col(spark, ["0812-3456-7890", "12-34", None, "tidak ada"], phone_digits) == ["081234567890", "1234", None, ""]
    assert one_col(spark, ["0812-3456-7890", "12-34", None, "1234567"], is_contactable) == [True, False, False, False]
    assert one_col(spark, ["  Puskesmas  Kota Baru ", "A\tB"], facility_slug) == ["puskesmas_kota_baru", "a_b"]
    assert one_col(spark, ["3201234567890123.0", "12-34", None, "ab"], mask_digits_but_last) == [
        "*************123.0", "12-34", None, "ab",
    ]


def test_bp_status_edges(spark):
    rows = [(140, 80), (139.5, 89.5), (None, 95), (150, None), (None, 80), (None, None), (129, 79), (130, 79)]
    df = spark.createDataFrame([(float(a) if a is not None else None, float(b) if b is not None else None) for a, b in rows], "s double, d double")
    out = df.select(bp_status("s", "d"), bp_below("s", "d", 130, 80)).collect()
    assert [r[0] for r in out] == [
        "uncontrolled", "controlled", "uncontrolled", "uncontrolled", None, None, "controlled", "controlled",
    ]
    assert [r[1] for r in out] == [False, False, False, False, False, False, True, False]


def test_sugar_bands_and_gaps(spark):
    rows = [
        ("RBS", 139.9), ("random", 140), ("rbs", 199), ("Rbs", 199.5), ("RBS", 200), ("fbs", 125.9), ("Fasting", 126),
        ("FBS", 200), ("HbA1c", 6.9), ("hba1c", 8.9), ("HBA1C", 8.95), ("hba1c", 9), ("ppbs", 100), (" rbs", 100),
        (None, 100), ("rbs", None), ("GDS", 100),
    ]
    df = spark.createDataFrame([(a, float(b) if b is not None else None) for a, b in rows], "t string, v double")
    got = [r[0] for r in df.select(sugar_status("t", "v")).collect()]
    assert got == [
        "controlled", "moderate", "moderate", None, "high", "controlled", "moderate", "high", "controlled",
        "moderate", None, "high", None, None, None, None, None,
    ]


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 31),), (dt.date(2026, 12, 1),), (dt.date(2000, 2, 29),)], "d date")
    out = df.select(month_of_index(month_index("d"))).collect()
    assert [r[0] for r in out] == [dt.date(2019, 1, 1), dt.date(2026, 12, 1), dt.date(2000, 2, 1)]
