"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "org_units", "patients", "encounters", "blood_pressures", "blood_sugars", "scheduled_visits",
    "call_results", "app_users", "teams", "team_members", "line_list", "visit_lists",
    "sheet_rows", "hierarchy_levels",
)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, sql: str, folder: str, limit: int = 10) -> str:
    """Empty string when equal; else a description of the first differences."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, folder)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(norm(v) for v in r) for r in srows)
    b = Counter(tuple(norm(v) for v in r) for r in drows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only in spark: {sorted(only_a, key=str)}\nonly in sql: {sorted(only_b, key=str)}"
    )
