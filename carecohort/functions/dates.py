"""Calendar helpers.

Months are handled as an integer index (``year * 12 + month - 1``) wherever
ranges of months are generated or compared, so "12 months later" is plain
integer arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text date formats tried in order; the first that yields a real calendar date wins.
LINE_LIST_DATE_FORMATS = ("d-M-yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M-d-yyyy", "M/d/yyyy")

_DAY, _MONTH = "(0?[1-9]|[12][0-9]|3[01])", "(0?[1-9]|1[0-2])"

# The text shape each format can match. Parsing is only attempted on text of
# that shape: a failed parse is costly, a regular expression test is not.
FORMAT_SHAPES = {
    "d-M-yyyy": f"^{_DAY}-{_MONTH}-[0-9]{{4}}$",
    "M-d-yyyy": f"^{_MONTH}-{_DAY}-[0-9]{{4}}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "M/d/yyyy": f"^{_MONTH}/{_DAY}/[0-9]{{4}}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def try_parse(text: Column, fmt: str) -> Column:
    """``try_to_timestamp(text, fmt)``, attempted only when the text has the format's shape."""
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    shape = FORMAT_SHAPES.get(fmt)
    return F.when(text.rlike(shape), parsed) if shape else parsed


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(_col(c)), "MM")


def quarter_start(c: Column | str) -> Column:
    """First day of the quarter of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(_col(c)), "quarter")


def month_index(c: Column | str) -> Column:
    """Months since year 0 of a date or timestamp: ``year * 12 + month - 1``."""
    c = _col(c)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def month_of_index(i: Column | str) -> Column:
    """First day of the month with index ``i`` (inverse of :func:`month_index`)."""
    i = _col(i)
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def index_of_date(d: dt.date) -> int:
    """Month index of a Python date."""
    return d.year * 12 + d.month - 1




def parse_text_date(c: Column | str, formats: tuple[str, ...] = LINE_LIST_DATE_FORMATS) -> Column:
    """Text to TIMESTAMP_NTZ: trimmed; '' and 'nan' (any case) are NULL; else the
    first of ``formats`` that parses to a real calendar date; else NULL."""
    text = F.trim(_col(c))
    parsed = F.coalesce(*[try_parse(text, fmt) for fmt in formats])
    blank = (text == "") | (F.lower(text) == "nan")
    return F.when(text.isNull() | blank, F.lit(None)).otherwise(parsed).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
