"""The supplied CSV load against a model that applies one line at a time. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carecohort.plans.supplied_csv import load_supplied_csvs
from carecohort.sources.store import TableStore
from carecohort.tables import Tables, load_tables
from tests.compare import norm

FILES = {
    "patients": ["patient_id", "patient_status", "registration_date", "death_date", "facility"],
    "encounters": ["patient_id", "encounter_date", "facility"],
    "blood_pressures": ["patient_id", "encounter_date", "systolic_bp", "diastolic_bp"],
    "blood_sugars": ["patient_id", "encounter_date", "blood_sugar_type", "blood_sugar_value"],
}
DATES = ("registration_date", "death_date", "encounter_date")


def read(column: str, text: str | None):
    """The value of a cell; raises ValueError if it has none of the allowed forms."""
    if text in (None, "NaT"):
        return None
    plain = text.strip(" ")
    if column == "patient_id":
        if not re.fullmatch("[+-]?[0-9]+", plain) or abs(int(plain)) >= 1 << 63:
            raise ValueError(text)
        return int(plain)
    if column in DATES:
        for form in ("%Y-%m-%d", "%m/%d/%Y", "%m-%d-%Y"):
            for time in ("", " %H:%M:%S"):
                try:
                    value = dt.datetime.strptime(plain, form + time)
                    return value.date() if column == "death_date" else value
                except ValueError:
                    pass
        raise ValueError(text)
    if column in ("systolic_bp", "diastolic_bp", "blood_sugar_value"):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", plain) or abs(Decimal(plain)) >= 10**12:
            raise ValueError(text)
        return Decimal(plain).quantize(Decimal("0.000001"), "ROUND_HALF_UP")
    return text


def model(t: Tables) -> tuple[list[tuple], int]:
    """The load's rows and its number of rejected lines, one line applied after the other."""
    rows = lambda df: [r.asDict() for r in df.collect()]
    names = [r["name"] for r in rows(t.org_units)]
    unit = {r["name"]: r["id"] for r in rows(t.org_units) if names.count(r["name"]) == 1}
    patients = {r["patient_id"]: r for r in rows(t.patients)}
    visits = {(r["patient_id"], r["encounter_date"]): r | {"blood_pressures": None, "blood_sugars": None} for r in rows(t.encounters)}
    by_id = {v["id"]: v for v in visits.values()}
    for name in ("blood_pressures", "blood_sugars"):
        for r in rows(t.get(name)):
            if r["encounter_id"] in by_id:
                by_id[r["encounter_id"]][name] = tuple(r[c] for c in FILES[name][2:])
    rejected, lines = 0, sorted(rows(t.csv_lines), key=lambda r: r["line_no"])
    given: dict = {}
    for name, columns in FILES.items():
        for line in (r for r in lines if r["file_name"] == name):
            try:
                line = {c: read(c, line[c]) for c in columns}
                if any(line.get(c, 1) is None for c in ("patient_id", "registration_date", "encounter_date")):
                    raise ValueError
                if name == "patients" and line["patient_status"] not in ("ALIVE", "DEAD"):
                    raise ValueError
            except ValueError:
                rejected += 1
                continue
            key = (line["patient_id"], line.get("encounter_date"))
            if name == "patients":
                old = patients.setdefault(key[0], {"registration_date": line["registration_date"], "death_date": None, "org_unit_id": None})
                old["patient_status"] = line["patient_status"]
                old["registration_date"] = min(old["registration_date"], line["registration_date"])
                old["death_date"] = line["death_date"] or old["death_date"]
                old["org_unit_id"] = unit.get(line["facility"]) or old["org_unit_id"]
            elif name == "encounters":
                old = visits.setdefault(key, {"blood_pressures": None, "blood_sugars": None})
                old["org_unit_id"] = unit.get(line["facility"])
            elif key in visits:
                first, second = (line[c] for c in columns[2:])
                if name == "blood_pressures" and not (first is None and second is None):
                    rank = (first is None, first or 0, second is None, second or 0)
                elif name == "blood_sugars" and second is not None:
                    rank = (second, first is None, first or "")
                    first = first or "RBS"
                else:
                    continue
                given[name, key] = min(given.get((name, key), (rank, (first, second))), (rank, (first, second)), key=lambda x: x[0])
    for (name, key), (_, values) in given.items():
        visits[key][name] = visits[key][name] or values
    about = lambda p: tuple(patients.get(p, {}).get(c) for c in ("patient_status", "registration_date", "death_date", "org_unit_id"))
    out = [(p, *about(p), d, v["org_unit_id"], *(v["blood_pressures"] or (None,) * 2), *(v["blood_sugars"] or (None,) * 2)) for (p, d), v in visits.items()]
    seen = {p for p, _ in visits}
    return out + [(p, *about(p), *(None,) * 6) for p in patients if p not in seen], rejected


def compare(t: Tables, store: TableStore) -> None:
    got, (want, rejected) = load_supplied_csvs(t, store).collect(), model(t)
    plain = lambda rows: sorted((tuple(norm(v) for v in r) for r in rows), key=str)
    assert plain(got) == plain(want)
    assert store.read("rejected_lines").count() == rejected
    for name in ("encounters", "blood_pressures", "blood_sugars"):
        table = store.read(name)
        assert table.count() == table.select("id").distinct().count()


def test_smallest_tables_equal_the_model(spark, sf0001, scratch_dir):
    compare(load_tables(spark, sf0001), TableStore(spark, f"{scratch_dir}/supplied"))


def test_odd_tables_equal_the_model(spark, odd_dir, scratch_dir):
    compare(load_tables(spark, odd_dir), TableStore(spark, f"{scratch_dir}/supplied-odd"))


@pytest.mark.parametrize("form", ["MM/dd/yyyy", "M-d-yyyy"])
def test_the_form_of_dates_changes_nothing(spark, sf0001, scratch_dir, form):
    t = load_tables(spark, sf0001)
    iso = F.col("encounter_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    other = F.when(iso, F.date_format(F.col("encounter_date").try_cast("date"), form))
    rewritten = t.csv_lines.withColumn("encounter_date", F.coalesce(other, "encounter_date"))
    assert rewritten.exceptAll(t.csv_lines).count() > 0
    loads = [load_supplied_csvs(t.replace(csv_lines=c), TableStore(spark, f"{scratch_dir}/{form[:2]}{i}")) for i, c in enumerate((t.csv_lines, rewritten))]
    assert loads[0].exceptAll(loads[1]).count() == loads[1].exceptAll(loads[0]).count() == 0


def test_a_missing_file_is_a_warning(spark, sf0001, scratch_dir, caplog):
    t = load_tables(spark, sf0001)
    without = t.csv_lines.where("file_name not in ('patients', 'blood_sugars')")
    store = TableStore(spark, f"{scratch_dir}/supplied-missing")
    load_supplied_csvs(t.replace(csv_lines=without), store)
    assert "patients" in caplog.text and "blood_sugars" in caplog.text
    assert store.read("patients").exceptAll(t.patients).count() == 0
