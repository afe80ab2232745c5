"""Independent SQL statements of what the jobs compute, for checking.

Each ``<job>.sql`` file beside the job's module states the job's result in
plain SQL over the input tables (the naive calendar x events form, not the
carry-forward plan the Spark jobs use), so the two formulations can be compared
row for row. ``{as_of}`` stands for the reporting date as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDERS = (Path(__file__).parent / "plans",)


def oracle_queries(as_of: str) -> dict[str, str]:
    """Every available statement by job name, with the reporting date filled in."""
    out: dict[str, str] = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text().replace("{as_of}", as_of)
    return out
