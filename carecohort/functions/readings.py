"""Clinical reading expressions: cleaning typed-in numbers and classifying control.

Thresholds (mmHg for blood pressure; mg/dL for random and fasting sugar, % for HbA1c):

* blood pressure uncontrolled at systolic >= 140 or diastolic >= 90;
  the stricter target is below 130/80.
* random sugar ('rbs', 'random'): controlled < 140, moderate 140-199, high >= 200.
* fasting sugar ('fbs', 'fasting'): controlled < 126, moderate 126-199, high >= 200.
* HbA1c ('hba1c'): controlled < 7, moderate 7-8.9, high >= 9.

Values in the gaps (above 199 and below 200, above 8.9 and below 9) and other
sugar types fall in no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TYPE = "decimal(18,6)"

RANDOM_SUGAR_TYPES = ("rbs", "random")
FASTING_SUGAR_TYPES = ("fbs", "fasting")
HBA1C_TYPES = ("hba1c",)


def clean_reading(c: Column | str) -> Column:
    """Keep digits and '.'; empty, a lone '.', or two or more dots give NULL.

    So '-5' reads 5 and '120/80' reads 12080, as a typed-in cell would.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    dots = F.length(kept) - F.length(F.regexp_replace(kept, r"\.", ""))
    bad = kept.isNull() | (kept == "") | (kept == ".") | (dots >= 2)
    return F.when(bad, F.lit(None).cast(READING_TYPE)).otherwise(kept.try_cast(READING_TYPE))


def bp_status(sys: Column | str, dia: Column | str) -> Column:
    """'uncontrolled' if either value is high (even with the other missing),
    'controlled' if both are present and below 140/90, else NULL."""
    s, d = _col(sys), _col(dia)
    high = (s >= 140) | (d >= 90)
    return (
        F.when(F.coalesce(high, F.lit(False)), F.lit("uncontrolled"))
        .when(s.isNotNull() & d.isNotNull() & (s < 140) & (d < 90), F.lit("controlled"))
    )


def bp_below(sys: Column | str, dia: Column | str, sys_limit: int, dia_limit: int) -> Column:
    """True when both values are present and below the limits, else false."""
    s, d = _col(sys), _col(dia)
    return F.coalesce((s < sys_limit) & (d < dia_limit), F.lit(False))


def sugar_status(sugar_type: Column | str, value: Column | str) -> Column:
    """'controlled', 'moderate' or 'high' by test type (lower-cased, not trimmed); else NULL."""
    t, v = F.lower(_col(sugar_type)), _col(value)
    is_random = t.isin(*RANDOM_SUGAR_TYPES)
    is_fasting = t.isin(*FASTING_SUGAR_TYPES)
    is_a1c = t.isin(*HBA1C_TYPES)
    return (
        F.when(is_random & (v < 140), "controlled")
        .when(is_random & (v >= 140) & (v <= 199), "moderate")
        .when(is_random & (v >= 200), "high")
        .when(is_fasting & (v < 126), "controlled")
        .when(is_fasting & (v >= 126) & (v <= 199), "moderate")
        .when(is_fasting & (v >= 200), "high")
        .when(is_a1c & (v < 7), "controlled")
        .when(is_a1c & (v >= 7) & (v <= 8.9), "moderate")
        .when(is_a1c & (v >= 9), "high")
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
