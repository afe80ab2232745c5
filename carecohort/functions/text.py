"""Text normalisation: patient keys, call outcomes, phone numbers, slugs, masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REMOVED_FROM_OVERDUE_LIST = "removed_from_overdue_list"
DIED = "died"


def patient_key(c: Column | str) -> Column:
    """National id text to BIGINT: trimmed, one trailing '.0' dropped, then only
    ASCII digits that fit a BIGINT; anything else is NULL."""
    k = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    return F.when(k.rlike(r"^[0-9]+$"), k.try_cast("bigint"))


def normalise_call_result(c: Column | str) -> Column:
    """Lower-case, each space to '_', '' to NULL (not trimmed)."""
    v = F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))
    return F.when(v != "", v)


def phone_digits(c: Column | str) -> Column:
    """The phone number with every non-digit removed (NULL stays NULL)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def comparable_name(c: Column | str) -> Column:
    """A name to compare: case, outer spaces and the length of inner runs of spaces don't matter; '' is none."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(_col(c)), " +", " ")), F.lit(""))


def is_contactable(c: Column | str) -> Column:
    """A phone number with at least eight digits; false for NULL."""
    return F.coalesce(F.length(phone_digits(c)) >= 8, F.lit(False))


def facility_slug(c: Column | str) -> Column:
    """Unit name as a slug: trimmed, lower-cased, each run of white space to '_'."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"\s+", "_")


def mask_digits_but_last(c: Column | str, keep: int = 4) -> Column:
    """Every digit except the last ``keep`` digits replaced by '*'."""
    return F.regexp_replace(_col(c), r"[0-9](?=(?:[^0-9]*[0-9]){%d})" % keep, "*")


def is_removal_call(result: Column | str) -> Column:
    """Call outcome that removes the patient from the overdue list (exact after lower-casing)."""
    return F.lower(_col(result)) == REMOVED_FROM_OVERDUE_LIST


def is_death_call(result: Column | str, reason: Column | str) -> Column:
    """Removal because the patient died, trimmed and case-insensitive; NULL never qualifies."""
    return F.coalesce(
        (F.lower(F.trim(_col(result))) == REMOVED_FROM_OVERDUE_LIST) & (F.lower(F.trim(_col(reason))) == DIED),
        F.lit(False),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
