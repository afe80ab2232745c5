"""How likely patients under care are to stay away for the next three months.

A logistic regression learns from earlier reporting dates, whose following three
months are known by now, and is applied to the patients of the as-of date. What
is known of a patient at a date are the visits, appointments and calls of the
twelve months before it. One pass over these events serves all dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.tables import Tables

KNOWN_MONTHS = 12
AHEAD_MONTHS = 3
#: Earlier dates to learn from, one per outcome period: two years show every season twice.
PAST_DATES = 8
RISK_WITHOUT_HISTORY = 0.5


def histories(t: Tables, as_of: dt.date) -> DataFrame:
    """(patient_id, at, ...) for every reporting date ``at`` and patient under care then; ``away`` tells what followed.

    Nothing dated on or after ``as_of`` is read, so ``away`` means nothing for that date.
    """
    event = lambda table, date, kind: table.select("patient_id", F.to_date(date).alias("date"), F.col(date).cast("timestamp_ntz").alias("time"), F.lit(kind).alias("kind"))
    events = (
        event(t.encounters, "encounter_date", "visit")
        .unionByName(event(t.scheduled_visits, "scheduled_date", "appointment"))
        .unionByName(event(t.call_results, "call_date", "call"))
        .where(F.col("date") < F.lit(as_of))
    )
    dates = F.array(*(F.add_months(F.lit(as_of), -AHEAD_MONTHS * k) for k in range(PAST_DATES + 1)))
    near = lambda at: (F.col("date") >= F.add_months(at, -KNOWN_MONTHS)) & (F.col("date") < F.add_months(at, AHEAD_MONTHS))
    known = F.col("date") < F.col("at")
    of = lambda kind, c="date": F.when(known & (F.col("kind") == kind), F.col(c))
    seen = events.withColumn("at", F.explode(F.filter(dates, near))).groupBy("patient_id", "at").agg(
        F.max(of("visit", "time")).alias("last_visit_date"),
        F.min(of("visit")).alias("first_visit"),
        F.count_distinct(of("visit")).alias("visits"),
        F.max(of("appointment")).alias("appointment"),
        F.max(of("call")).alias("call"),
        (F.count_if(~known & (F.col("kind") == "visit")) == 0).cast("double").alias("away"),
    )
    alive = F.col("death_date").isNull() | (F.col("death_date") >= F.col("at"))
    patients = t.patients.select("patient_id", "org_unit_id", "registration_date", "death_date")
    return seen.where("visits > 0").join(patients, "patient_id").where(alive & (F.to_date("registration_date") < F.col("at")))


def features() -> Column:
    """What tells whether a patient comes back: how long ago they came, against how often they do."""
    last = F.to_date("last_visit_date")
    days = F.datediff("at", last)
    rhythm = F.datediff(last, "first_visit") / F.greatest(F.col("visits") - 1, F.lit(1))
    once = (F.col("visits") == 1).cast("double")
    later = lambda c: F.coalesce((F.col(c) > last).cast("double"), F.lit(0.0))
    steps = [(days > 30 * k).cast("double") for k in range(1, KNOWN_MONTHS)]
    return array_to_vector(F.array(
        F.log1p(days), F.log("visits"), once, F.log1p(rhythm), F.log((days + 15) / (rhythm + 15)) * (1 - once),
        later("appointment"), later("call"), F.log1p(F.datediff("at", "registration_date")), *steps,
    ))


def dropout_risk(t: Tables, as_of: dt.date) -> DataFrame:
    """(patient_id, org_unit_id, last_visit_date, risk) of every patient under care at ``as_of``.

    Without any earlier patient to learn from, every risk is :data:`RISK_WITHOUT_HISTORY`.
    """
    ensure_checkpoint_dir(t.spark)
    rows = histories(t, as_of).withColumn("features", features()).checkpoint()
    past, now = rows.where(F.col("at") < F.lit(as_of)), rows.where(F.col("at") == F.lit(as_of))
    if past.isEmpty():
        return now.select("patient_id", "org_unit_id", "last_visit_date", F.lit(RISK_WITHOUT_HISTORY).alias("risk"))
    model = LogisticRegression(labelCol="away", regParam=0.002, family="binomial").fit(past)
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(now).select("patient_id", "org_unit_id", "last_visit_date", risk)
