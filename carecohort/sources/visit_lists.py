"""Reading the raw multi-visit export (CSV whose cells hold several visits).

Headers are normalised like line-list headers ('No MR' -> no_mr, 'Tekanan Darah'
-> tekanan_darah). The sugar column may appear under several names; the first
present one is used. Quoted cells may span lines and contain doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.sources.line_list import normalise_header

# Column names under which exports carry the sugar readings, in order of preference.
SUGAR_COLUMN_NAMES = ("Gula Darah", "gula_darah", "Gula darah", "Blood Sugar", "blood_sugar")
VISIT_LIST_COLUMNS = ("no_mr", "tanggal", "tekanan_darah", "desa", "gula_darah")


def as_visit_lists(df: DataFrame, row_no: str | None = "row_no") -> DataFrame:
    """The export's columns under normalised names, all text, ``row_no`` kept or added."""
    sugar = next((c for c in SUGAR_COLUMN_NAMES if c in df.columns), None)
    renamed = {c: normalise_header(c) for c in df.columns if c != sugar}
    cols = [F.col(c).cast("string").alias(n) for c, n in renamed.items() if n in VISIT_LIST_COLUMNS and n != "gula_darah"]
    cols.append((F.col(sugar).cast("string") if sugar else F.lit(None).cast("string")).alias("gula_darah"))
    have = {n for n in renamed.values()}
    for n in ("no_mr", "tanggal", "tekanan_darah", "desa"):
        if n not in have:
            cols.append(F.lit(None).cast("string").alias(n))
    position = F.col(row_no).cast("bigint") if row_no and row_no in df.columns else F.monotonically_increasing_id()
    return df.select(position.alias("row_no"), *cols).select("row_no", *VISIT_LIST_COLUMNS)


def read_visit_lists(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The export as a DataFrame of text columns with a position ``row_no``.

    For CSV, ``row_no`` increases in file order (file, then position within the
    split); it only orders rows, it is not a line number.
    """
    if fmt == "parquet":
        return as_visit_lists(spark.read.parquet(path))
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    return as_visit_lists(raw, row_no=None)
