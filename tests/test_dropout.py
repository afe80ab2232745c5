"""Drop-out risk: measured on what followed, and blind to it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carecohort import jobs
from carecohort.plans.dropout import dropout_risk
from carecohort.tables import load_tables

AS_OF = dt.date(2026, 10, 1)


def test_risk_tells_who_stays_away(spark, sf0001):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    risk = jobs.dropout_risk(spark, folder, AS_OF).toPandas().set_index("patient_id")["risk"]
    date = F.to_date("encounter_date")
    followed = load_tables(spark, folder).encounters.where((date >= F.lit(AS_OF)) & (date < F.lit(dt.date(2027, 1, 1))))
    away = ~risk.index.isin([r[0] for r in followed.select("patient_id").distinct().collect()])
    stayed, came = away.sum(), (~away).sum()
    right_pairs = (risk.rank()[away].sum() - stayed * (stayed + 1) / 2) / (stayed * came)
    assert len(risk) > 1000 and risk.between(0, 1).all()
    assert right_pairs >= 0.75 and abs(risk.mean() - away.mean()) < 0.05


def test_nothing_from_the_date_on_matters(spark, sf0001):
    t = load_tables(spark, sf0001)
    before = lambda table, c: table.where(F.to_date(c) < F.lit(AS_OF))
    earlier = t.replace(
        patients=before(t.patients, "registration_date").withColumn("death_date", F.when(F.col("death_date") < F.lit(AS_OF), F.col("death_date"))),
        encounters=before(t.encounters, "encounter_date"),
        scheduled_visits=before(t.scheduled_visits, "scheduled_date"),
        call_results=before(t.call_results, "call_date"),
    )
    found = lambda tables: {r.patient_id: (r.last_visit_date, pytest.approx(r.risk, abs=1e-6)) for r in dropout_risk(tables, AS_OF).collect()}
    assert found(t) == {k: (last, risk.expected) for k, (last, risk) in found(earlier).items()} != {}


def test_without_patients_or_history(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert dropout_risk(t.replace(encounters=t.encounters.limit(0)), AS_OF).count() == 0
    first = t.replace(encounters=t.encounters.where(F.to_date("encounter_date").between("2026-09-01", "2026-09-30")))
    assert all(0 <= r.risk <= 1 for r in dropout_risk(first, AS_OF).collect())
