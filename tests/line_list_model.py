"""A row-at-a-time Python model of line-list ingestion, written from the rules
(not from the Spark code), to check the set-wise merges against."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

LEVELS = [("wilayah", "Global"), ("district", None), ("puskesmas", "UNKNOWN"), ("shc", None), ("village", None), ("small_village", None)]


def sp_trim(s):
    return None if s is None else s.strip(" ")


def key(nik):
    if nik is None:
        return None
    s = re.sub(r"\.0$", "", sp_trim(nik))
    if not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v < 2**63 else None


def parse_date(text):
    if text is None:
        return None
    s = sp_trim(text)
    if s == "" or s.lower() == "nan":
        return None
    tries = [
        (r"(\d{1,2})-(\d{1,2})-(\d{4})", lambda m: (int(m[3]), int(m[2]), int(m[1]), 0, 0, 0)),
        (r"(\d{4})-(\d{2})-(\d{2})", lambda m: (int(m[1]), int(m[2]), int(m[3]), 0, 0, 0)),
        (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", lambda m: tuple(int(m[i]) for i in range(1, 7))),
        (r"(\d{1,2})-(\d{1,2})-(\d{4})", lambda m: (int(m[3]), int(m[1]), int(m[2]), 0, 0, 0)),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda m: (int(m[3]), int(m[1]), int(m[2]), 0, 0, 0)),
    ]
    for pattern, parts in tries:
        m = re.fullmatch(pattern, s)
        if m:
            try:
                return dt.datetime(*parts(m))
            except ValueError:
                continue
    return None


def reading(text):
    if text is None:
        return None
    s = re.sub(r"[^0-9.]", "", text)
    if s in ("", ".") or s.count(".") >= 2:
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 12 else None


def call_result(text):
    if text is None:
        return None
    v = text.lower().replace(" ", "_")
    return v or None


def clean(row: dict) -> dict:
    sugar = reading(row["gula_darah"])
    stype = row["jenis_gula_darah"]
    if sugar is not None and (stype is None or stype == ""):
        stype = "RBS"
    chain = []
    for level, (col, default) in enumerate(LEVELS, 1):
        v = row[col]
        if v == "":
            v = None
        if v is None:
            v = default
        if v is not None:
            chain.append(f"{level}:{v}")
    def d(c):
        return parse_date(row[c])

    return {
        "ord": (row["uploaded_at"], row["source_file"], row["row_no"]),
        "patient_id": key(row["nik"]),
        "patient_name": row["nama_pasien"], "gender": row["jenis_kelamin"], "phone_number": row["no_telp"],
        "birth_date": d("tgl_lahir").date() if d("tgl_lahir") else None,
        "registration_date": d("tanggal_pendaftaran"), "last_visit": d("kunjungan_terakhir"),
        "htn": d("tgl_kunjungan_ht"), "dm": d("tgl_kunjungan_dm"),
        "sys": reading(row["sistole"]), "dia": reading(row["diastole"]), "sugar": sugar, "sugar_type": stype,
        "scheduled": d("tgl_terjadwal").date() if d("tgl_terjadwal") else None,
        "call_date": d("tgl_panggilan").date() if d("tgl_panggilan") else None,
        "call_result": call_result(row["jenis_hasil"]), "removed_reason": row["alasan_dihapus"],
        "path": " > ".join(chain),
    }


def unit_paths(org_units: list[dict]) -> dict[int, str | None]:
    by_id = {u["id"]: u for u in org_units}
    out = {}
    for u in org_units:
        seen, cur, ok = [], u, True
        while True:
            seen.append(cur["id"])
            p = cur["parent_id"]
            if p is None or p not in by_id:
                break
            if p in seen:
                ok = False
                break
            cur = by_id[p]
        out[u["id"]] = " > ".join(f'{by_id[i]["level"]}:{by_id[i]["name"]}' for i in reversed(seen)) if ok else None
    return out


def ingest(raw_rows: list[dict], t: dict[str, list[dict]]) -> dict[str, dict]:
    rows = [clean(r) for r in raw_rows if r["wilayah"] is not None]
    rows = [r for r in rows if r["registration_date"] is not None and r["patient_id"] is not None]
    rows.sort(key=lambda r: r["ord"])
    paths = unit_paths(t["org_units"])

    patients = {
        p["patient_id"]: {**p, "org_path": paths.get(p["org_unit_id"]) if p["org_unit_id"] is not None else None}
        for p in t["patients"]
    }
    enc_by_id = {e["id"]: e for e in t["encounters"]}
    encounters = {}
    for e in sorted(t["encounters"], key=lambda e: e["id"], reverse=True):
        encounters[(e["patient_id"], e["encounter_date"])] = paths.get(e["org_unit_id"]) if e["org_unit_id"] is not None else None
    bps, sugars = {}, {}
    for b in sorted(t["blood_pressures"], key=lambda b: b["id"]):
        e = enc_by_id.get(b["encounter_id"])
        if e:
            bps[(e["patient_id"], e["encounter_date"])] = (b["systolic_bp"], b["diastolic_bp"])
    for s in sorted(t["blood_sugars"], key=lambda s: s["id"]):
        e = enc_by_id.get(s["encounter_id"])
        if e:
            sugars[(e["patient_id"], e["encounter_date"])] = (s["blood_sugar_type"], s["blood_sugar_value"])
    scheduled = {}
    for s in sorted(t["scheduled_visits"], key=lambda s: s["scheduled_id"], reverse=True):
        scheduled[(s["patient_id"], s["scheduled_date"])] = paths.get(s["org_unit_id"]) if s["org_unit_id"] is not None else None
    calls = {}
    for c in sorted(t["call_results"], key=lambda c: c["call_id"], reverse=True):
        calls[(c["patient_id"], c["call_date"])] = [
            c["result_type"], c["removed_reason"], paths.get(c["org_unit_id"]) if c["org_unit_id"] is not None else None,
        ]

    for r in rows:
        pid = r["patient_id"]
        p = patients.get(pid)
        if p is None:
            p = patients[pid] = {
                "patient_id": pid, "patient_name": r["patient_name"], "gender": r["gender"],
                "phone_number": r["phone_number"], "patient_status": "ALIVE",
                "registration_date": r["registration_date"], "birth_date": r["birth_date"], "death_date": None,
                "org_path": r["path"],
            }
        else:
            p["registration_date"] = min(p["registration_date"], r["registration_date"])
        has_bp = r["sys"] is not None or r["dia"] is not None
        has_sugar = r["sugar"] is not None
        if r["htn"] and r["dm"]:
            writes = []
            if has_bp:
                writes.append((r["htn"], True, False, False))
            if has_sugar:
                writes.append((r["dm"], False, True, False))
            if not has_bp and not has_sugar:
                writes.append((r["htn"], False, False, False))
        else:
            date = r["htn"] or r["dm"] or r["last_visit"] or r["registration_date"]
            fallback = not r["htn"] and not r["dm"] and not r["last_visit"] and not has_bp and not has_sugar
            writes = [(date, has_bp, has_sugar, fallback)]
        for date, w_bp, w_sugar, fallback in writes:
            k = (pid, date)
            if fallback:
                if k not in encounters:
                    encounters[k] = r["path"]
            else:
                encounters[k] = r["path"]
            if w_bp:
                bps[k] = (r["sys"], r["dia"])
            if w_sugar:
                sugars[k] = (r["sugar_type"], r["sugar"])
        if r["scheduled"] is not None and (pid, r["scheduled"]) not in scheduled:
            scheduled[(pid, r["scheduled"])] = r["path"]
        if r["call_date"] is not None:
            k = (pid, r["call_date"])
            if k in calls:
                calls[k][0], calls[k][1] = r["call_result"], r["removed_reason"]
            else:
                calls[k] = [r["call_result"], r["removed_reason"], r["path"]]
        death = (
            sp_trim(r["call_result"] or "").lower() == "removed_from_overdue_list"
            and sp_trim(r["removed_reason"] or "").lower() == "died"
            and r["call_date"] is not None
        )
        if death and p["patient_status"] == "ALIVE":
            p["patient_status"] = "DEAD"
            p["death_date"] = p["death_date"] or r["call_date"]
    return {
        "patients": patients, "encounters": encounters, "blood_pressures": bps, "blood_sugars": sugars,
        "scheduled_visits": scheduled, "call_results": calls,
    }
