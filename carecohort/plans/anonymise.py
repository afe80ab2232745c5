"""A shareable copy of the uploaded line lists, without names, numbers or facilities.

Equal originals get equal substitutes, so rows still line up for analysis.

Patient ids and phone numbers, nearly as many as there are rows, become codes
worked out from the value and a secret key where the row is, so rows are not
moved. Only the distinct values are compared, to make sure that no two share a code.

The distinct values of the other columns are put in an order that depends on the
key and numbered; a substitute is written from that number alone, so nothing of
the original remains in it, and without the key its place in the order says
nothing. Tables of substitutes are broadcast while small. Larger ones are joined
by value, and values on very many rows are broadcast on their own, so that their
rows never meet in one task.
"""

from __future__ import annotations

import secrets
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.text import patient_key
from carecohort.operators.lookup import BROADCAST_ROWS
from carecohort.operators.numbering import number_rows

UNIT_COLUMNS = ("puskesmas", "shc", "village", "small_village")
#: A value on more rows than this is looked up apart from the others.
FREQUENT = 1_000_000
#: Random bits of a code; with the leading 1 it is a number of 19 digits that fits a BIGINT.
CODE_BITS = 60
#: Syllables of made-up names; the leading letter keeps them apart from real ones.
SYLLABLES = [c + v for c in "bdfgklmnprst" for v in "aeiou"]


def made_up_name(number: Column) -> Column:
    """A name that spells ``number`` in syllables, such as 'Xaba Xateki'."""
    syllable = lambda power: F.get(
        F.array(*map(F.lit, SYLLABLES)), F.pmod(F.floor(number / len(SYLLABLES) ** power), F.lit(len(SYLLABLES))).cast("int")
    )
    return F.concat(F.lit("Xa"), syllable(0), F.lit(" Xa"), *(syllable(k) for k in range(1, 6)))


def code_of(value: Column, key: str, bits: int = CODE_BITS) -> Column:
    """A number of ``bits`` bits after a leading 1, which only the holder of ``key`` can work out from ``value``."""
    mixed = F.conv(F.substring(F.sha2(F.concat(F.lit(key), value), 256), 1, 15), 16, 10).cast("long")
    return F.shiftrightunsigned(mixed, CODE_BITS - bits) + F.lit(1 << bits)


def with_codes(rows: DataFrame, column: str, value: Column, key: str, bits: int = CODE_BITS) -> DataFrame:
    """``rows`` with ``column`` replaced by a code of ``value``, different for different values; NULL and '' stay."""
    values = rows.select(value.alias("value")).where("value <> ''").distinct()
    for attempt in count():
        code = lambda text: code_of(text, f"{key}:{column}:{attempt}:", bits)
        # two values rarely share a code; all codes are then made anew
        if values.groupBy(code(F.col("value")).alias("code")).count().where("count > 1").isEmpty():
            break
    written = F.when(value != "", code(value).cast("string"))
    return rows.withColumn(column, F.coalesce(written, F.when(F.col(column).isNotNull(), F.lit(""))))


def numbered_values(rows: DataFrame, values: list[Column], key: str) -> DataFrame:
    """(value, frequent, number) of every distinct text in ``values`` but NULL and '', in an order set by ``key``."""
    every = rows.select(F.explode(F.array(*values)).alias("value")).where("value <> ''")
    counted = every.groupBy("value").agg((F.count("*") > FREQUENT).alias("frequent"))
    mixed = counted.withColumn("order", F.sha2(F.concat(F.lit(key), "value"), 256))
    return number_rows(mixed, "number", "order").select("value", "frequent", "number").checkpoint()


def substitute(rows: DataFrame, column: str, value: Column, numbers: DataFrame, written: Column) -> DataFrame:
    """``rows`` with ``column`` replaced by what ``written`` makes of the number of ``value``; NULL and '' stay."""
    rows = rows.withColumn("_value", value)
    if numbers.count() <= BROADCAST_ROWS:
        found = rows.join(F.broadcast(numbers), F.col("_value") == F.col("value"), "left")
    else:
        often = numbers.where("frequent").select(F.col("value").alias("_often"), F.col("number").alias("_number"))
        rows = rows.join(F.broadcast(often), F.col("_value") == F.col("_often"), "left")
        # rows that need no further look-up get keys of their own, or they would all go to one task
        open_ = F.col("_number").isNull() & (F.col("_value") != "")
        rows = rows.withColumn("_key", F.when(open_, F.col("_value")).otherwise(F.concat(F.lit("\0"), F.rand().cast("string"))))
        found = rows.join(numbers.where("not frequent"), F.col("_key") == F.col("value"), "left")
        found = found.withColumn("number", F.coalesce("_number", "number")).drop("_often", "_number", "_key")
    return found.withColumn(column, F.coalesce(written, F.when(F.col(column).isNotNull(), F.lit("")))).drop("_value", "value", "frequent", "number")


def anonymise_line_list(line_list: DataFrame, key: str | None = None) -> DataFrame:
    """``line_list`` with people, numbers, facilities and file names replaced, old record numbers removed.

    Patient ids count as equal when ingestion reads them as the same number; an
    unreadable one becomes ''. A unit name gets the same placeholder in every
    column. Copies made with the same ``key`` agree; without one, each copy is
    made with a new random key.
    """
    key = key or secrets.token_hex(16)
    text = lambda prefix: F.concat(F.lit(prefix), F.col("number").cast("string"))
    out = with_codes(line_list, "nik", patient_key("nik").cast("string"), key)
    out = with_codes(out, "no_telp", F.col("no_telp"), key)
    plain = {"nama_pasien": made_up_name(F.col("number")), "source_file": F.concat(text("upload-"), F.lit(".xlsx"))}
    for column, written in plain.items():
        out = substitute(out, column, F.col(column), numbered_values(line_list, [F.col(column)], key), written)
    units = numbered_values(line_list, [F.col(c) for c in UNIT_COLUMNS], key)
    for column in UNIT_COLUMNS:
        out = substitute(out, column, F.col(column), units, text("Unit "))
    return out.withColumn("no_rm_lama", F.lit(None).cast("string")).select(*line_list.columns)
