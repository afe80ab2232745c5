"""Finding the patient behind uploaded rows with a placeholder or unreadable id.

Rows are compared by name, birth date and phone; two that agree in at least two
of the three belong to the same person. Each agreement of two details is a join
key, so no row is compared with all others. A key that many patients share is
only counted: of the up to three keys of a row, the one with most patients gives
its number of patients, and only the patients of the others are listed, without
those already counted. All these tables grow with the number of people, so they
are joined by sorting and none is broadcast.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.functions.dates import parse_text_date
from carecohort.functions.text import comparable_name, patient_key, phone_digits
from carecohort.plans.line_list import is_blank, spread
from carecohort.sources.line_list import as_line_list
from carecohort.tables import Tables

DETAILS = ("name", "birth", "phone")
PHONE_DIGITS = 8


def usable_id(c: str) -> Column:
    """False for NULL and for placeholders, ids whose digits are all the same."""
    return F.coalesce(~F.col(c).cast("string").rlike(r"^(\d)\1*$"), F.lit(False))


def person(name: str, birth: Column, phone: str) -> Column:
    """The comparable details of a row; phones compare by their last digits."""
    digits = phone_digits(phone)
    return F.struct(
        comparable_name(name).alias("name"),
        birth.cast("string").alias("birth"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
    )


def agreements(who: str) -> Column:
    """Every pair of details that a person has."""
    pair = lambda a, b: F.struct(F.lit(f"{a}, {b}").alias("of"), F.col(who)[a].alias("first"), F.col(who)[b].alias("second"))
    both = lambda a, b: F.col(who)[a].isNotNull() & F.col(who)[b].isNotNull()
    return F.filter(F.array(*(F.when(both(a, b), pair(a, b)) for a, b in combinations(DETAILS, 2))), lambda x: x.isNotNull())


def patients_behind(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(who, candidates, recovered_id) for each distinct ``who`` of ``unknown`` that agrees with a row of ``known``.

    ``known`` holds (patient_id, who). ``recovered_id`` is NULL unless there is one candidate.
    """
    index = known.select("patient_id", F.explode(agreements("who")).alias("agreement")).distinct().hint("merge")
    sizes = index.groupBy("agreement").agg(F.count("*").alias("patients"), F.min("patient_id").alias("least"))
    asked = unknown.select("who").distinct().withColumn("agreement", F.explode(agreements("who")))
    hits = asked.join(sizes.hint("merge"), "agreement").groupBy("who").agg(
        F.sort_array(F.collect_list(F.struct("patients", "agreement", "least")), asc=False).alias("hits")
    )
    hits = hits.select("who", F.col("hits")[0].alias("most"), F.expr("slice(hits, 2, 2)").alias("others"))
    listed = hits.select("who", F.col("most.agreement").alias("counted"), F.explode("others.agreement").alias("agreement")).join(index, "agreement")
    counted = index.withColumnRenamed("agreement", "counted")
    more = listed.join(counted, ["counted", "patient_id"], "left_anti").groupBy("who").agg(F.count_distinct("patient_id").alias("more")).hint("merge")
    found = hits.join(more, "who", "left").withColumn("candidates", F.col("most.patients") + F.coalesce("more", F.lit(0)))
    return found.select("who", "candidates", F.when(F.col("candidates") == 1, F.col("most.least")).alias("recovered_id"))


def with_recovered_ids(t: Tables) -> DataFrame:
    """The line list with recovered ids filled in, and for rows that had no usable id ``candidates`` and ``recovered_id``.

    ``candidates`` is NULL for blank rows and rows with an id of their own, which stay as they are.
    """
    rows = spread(as_line_list(t.line_list))
    rows = rows.withColumn("_id", patient_key("nik")).withColumn(
        "who", person("nama_pasien", F.to_date(parse_text_date("tgl_lahir")), "no_telp")
    )
    lost = ~is_blank() & ~usable_id("_id")
    # reading dates and names is costly: the people in the line list are worked out once for all comparisons
    ensure_checkpoint_dir(t.spark)
    people = rows.where(~is_blank()).select(F.col("_id").alias("patient_id"), "who").distinct().checkpoint()
    unknown, uploaded = people.where(~usable_id("patient_id")), people.where(usable_id("patient_id"))
    stored = t.patients.where(usable_id("patient_id")).select("patient_id", person("patient_name", F.col("birth_date"), "phone_number").alias("who"))
    # only rows without an id go through the join
    answered = rows.where(lost).join(patients_behind(unknown, stored.union(uploaded)).hint("merge"), "who", "left")
    return (
        answered.unionByName(rows.where(~lost), allowMissingColumns=True)
        .withColumn("candidates", F.when(lost, F.coalesce("candidates", F.lit(0))))
        .withColumn("nik", F.coalesce(F.col("recovered_id").cast("string"), "nik"))
        .drop("who", "_id")
    )
