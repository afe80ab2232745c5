"""Uploaded sheets: own headers, streaming and replays, and reports on uploads.

All sheets and people here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from carecohort import jobs
from carecohort.plans import ingest
from carecohort.plans.ingest import visits_with_readings
from carecohort.plans.upload_quality import facility_monthly_uploads, patient_identity_conflicts
from carecohort.sources.line_list import LINE_LIST_COLUMNS
from carecohort.sources.sheets import as_uploaded_rows, read_csv_sheets
from carecohort.sources.store import TableStore
from carecohort.streaming import line_list_stream as stream
from carecohort.tables import Tables, load_tables

FULL = """Wilayah,District,Puskesmas,NIK,Nama Pasien,Tanggal Pendaftaran,Tgl. Kunjungan HT,Sistole,Diastole
Utara,Satu,Melati,801,"Ana ""Ani"", B",01-02-2025,05-02-2025,150,90
,Satu,Melati,802,"Budi
Dua",01-02-2025,,,
"""
#: another order, no district, a column of its own, a short last line and a row without a registration date
OTHER = """wilayah *,DIASTOLE,sistole ,catatan,nik,puskesmas,tgl-kunjungan-ht,tanggal pendaftaran
Utara,80,120,x,803,Mawar,06-02-2025,02-02-2025
Utara,80,120,x,804,Mawar,06-02-2025
"""


@pytest.fixture
def uploads(scratch_dir):
    folder = tempfile.mkdtemp(prefix="uploads-", dir=scratch_dir)
    for name, text in (("a.csv", FULL), ("b.csv", OTHER)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_each_sheet_is_read_by_its_own_headers(spark, uploads):
    got = {r["nik"]: r for r in read_csv_sheets(spark, uploads).collect()}
    assert set(got) == {"801", "803", "804"}  # the line without a first cell is no data
    a, b, short = got["801"], got["803"], got["804"]
    assert (a["district"], a["puskesmas"], a["nama_pasien"], a["sistole"], a["diastole"]) == ("Satu", "Melati", 'Ana "Ani", B', "150", "90")
    assert (b["district"], b["puskesmas"], b["nama_pasien"], b["sistole"], b["diastole"]) == (None, "Mawar", None, "120", "80")
    assert short["tanggal_pendaftaran"] is None and a["source_file"] == "a.csv"


@pytest.mark.parametrize("cells, fails", [(256, False), (257, True)])
def test_cells_are_read_or_refused_but_never_dropped(spark, scratch_dir, cells, fails):
    folder = tempfile.mkdtemp(prefix="wide-", dir=scratch_dir)
    header = ["wilayah", *(f"x{i}" for i in range(cells - 2)), "nik"]
    with open(f"{folder}/wide.csv", "w", encoding="utf-8") as f:
        # empty cells at the end of a line are no content
        f.write(",".join(header) + ",,,\n" + "Utara," + '"a,b"' + "," * (cells - 2) + "805\n")
    if fails:
        with pytest.raises(Exception, match="more than 256 cells in a line of wide.csv"):
            read_csv_sheets(spark, folder).collect()
    else:
        assert [r["nik"] for r in read_csv_sheets(spark, folder).collect()] == ["805"]


def _all(store: TableStore, name: str) -> list:
    df = store.read(name)
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def test_a_stream_stopped_before_its_record_replays_without_double_counting(spark, sf0001, scratch_dir, uploads, monkeypatch):
    work = tempfile.mkdtemp(prefix="replay-", dir=scratch_dir)
    base = load_tables(spark, sf0001)

    def run():
        stream.start_line_list_stream(spark, uploads, base, f"{work}/tables", f"{work}/checkpoint", "csv").awaitTermination()

    stop = RuntimeError("stopped before the batch is recorded")
    write = TableStore.write

    def stopping(self, table, *args, **kw):
        if table == stream.APPLIED_BATCHES:
            raise stop
        return write(self, table, *args, **kw)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(Exception, match="stopped before"):
        run()
    names = ("ingest_audit", "line_list_rejects", "encounters", "blood_pressures", "hierarchy_levels")
    store = TableStore(spark, f"{work}/tables")
    first = {n: _all(store, n) for n in names}
    monkeypatch.setattr(TableStore, "write", write)
    run()
    assert {n: _all(store, n) for n in names} == first
    assert len(first["ingest_audit"]) == 2 and len(first["line_list_rejects"]) == 1
    visits = {r["patient_id"]: r for r in visits_with_readings(store).where("patient_id in (801, 803, 804)").collect()}
    assert set(visits) == {801, 803}
    assert (visits[803]["org_path"], int(visits[803]["systolic_bp"])) == ("1:Utara > 3:Mawar", 120)


def _line_list(spark, rows: list[dict]) -> Tables:
    names = ("source_file", "row_no", "uploaded_at", *LINE_LIST_COLUMNS)
    schema = "source_file string, row_no bigint, uploaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in LINE_LIST_COLUMNS)
    filled = [{"wilayah": "U", "tanggal_pendaftaran": "01-01-2025", "row_no": i} | r for i, r in enumerate(rows)]
    return Tables(spark, line_list=spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schema))


def test_uploads_per_month_show_silent_months(spark):
    row = lambda month, file, nik, **more: {"uploaded_at": dt.datetime(2025, month, 9), "source_file": file, "nik": nik, "district": "D"} | more
    t = _line_list(spark, [
        row(1, "a", "1", puskesmas="Melati"), row(1, "b", "1", puskesmas=" MELATI "), row(1, "b", "x", puskesmas="Melati"),
        row(4, "c", "2", puskesmas="Melati"), row(2, "d", "3", puskesmas="Mawar", district=None), row(6, "e", "4", puskesmas="Late"),
    ])
    got = sorted(map(tuple, facility_monthly_uploads(t, dt.date(2025, 4, 15)).collect()), key=repr)
    day = lambda m: dt.date(2025, m, 1)
    assert got == sorted([
        ("d", "melati", day(1), 2, 2, 1, 0), ("d", "melati", day(2), 0, 0, 0, 1), ("d", "melati", day(3), 0, 0, 0, 2),
        ("d", "melati", day(4), 1, 1, 1, 0), (None, "mawar", day(2), 1, 1, 1, 0), (None, "mawar", day(3), 0, 0, 0, 1),
        (None, "mawar", day(4), 0, 0, 0, 2),
    ], key=repr)


def test_ids_that_several_people_share(spark):
    row = lambda nik, name, **more: {"nik": nik, "nama_pasien": name} | more
    t = _line_list(spark, [
        row("1", "Ana  Éva", no_telp="08-1"), row("1.0", " ana éva ", no_telp="081"), row("1", ""),  # one person
        row("2", "Ana", puskesmas="X", no_telp="-"), row("2", "Budi", puskesmas="x"), row("2", None, puskesmas="Y"),
        row("3", "Ana", tgl_lahir="01-02-1950"), row("3", "Ana", tgl_lahir="02-02-1950"),
    ])
    assert sorted(map(tuple, patient_identity_conflicts(t).collect())) == [(2, 3, 2, 0, 0, 2), (3, 2, 1, 2, 0, 1)]


def test_streamed_sheets_give_the_visits_of_one_batch(spark, sf0001):
    t = load_tables(spark, sf0001)
    visits = jobs.stream_uploaded_sheets(spark, sf0001)
    batch = t.replace(line_list=as_uploaded_rows(t.sheet_rows))
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(visits.select("patient_id", "encounter_date", "org_path")) == rows(ingest.line_list_encounters(batch))
    pressures = visits.where("systolic_bp is not null or diastolic_bp is not null")
    merged = ingest.line_list_blood_pressures(batch).where("systolic_bp is not null or diastolic_bp is not null")
    columns = ("patient_id", "encounter_date", "systolic_bp", "diastolic_bp")
    assert rows(pressures.select(*columns)) == rows(merged.select(*columns))
