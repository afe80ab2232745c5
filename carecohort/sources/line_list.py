"""Reading uploaded facility line lists as all-text tables.

Every cell is text so that nothing is lost before cleaning; headers are
normalised (lower case, runs of other characters to '_', '_' trimmed at both
ends), and columns a table lacks read as NULL. Sheets with headers of their own
are read by :mod:`carecohort.sources.sheets`. ``source_file``, ``row_no``
(1-based line in the file) and ``uploaded_at`` record where each row came from,
which fixes the order in which rows are applied.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sheet columns the ingestion reads, after header normalisation.
LINE_LIST_COLUMNS = (
    "wilayah", "district", "puskesmas", "shc", "village", "small_village",
    "nik", "no_rm_lama", "nama_pasien", "jenis_kelamin", "no_telp",
    "tgl_lahir", "tanggal_pendaftaran", "kunjungan_terakhir", "tgl_kunjungan_ht", "tgl_kunjungan_dm",
    "sistole", "diastole", "gula_darah", "jenis_gula_darah",
    "tgl_terjadwal", "tgl_panggilan", "jenis_hasil", "alasan_dihapus",
)
PROVENANCE_COLUMNS = ("source_file", "row_no", "uploaded_at")


def normalise_header(name: str) -> str:
    """lower case; each run of characters outside [a-z0-9_] becomes '_'; '_' trimmed."""
    return re.sub(r"[^a-z0-9_]+", "_", str(name).lower()).strip("_")


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename columns by :func:`normalise_header` (metadata only, no data pass)."""
    return df.toDF(*[normalise_header(c) for c in df.columns])


POSITION_TYPE = "struct<file:string,row:bigint>"


def _position(df: DataFrame):
    """Physical position of each row in its input file, when the input is a file scan:
    it orders rows that share (uploaded_at, source_file, row_no) as they were delivered."""
    if "line_pos" in df.columns:
        return F.col("line_pos")
    if not df.inputFiles():
        return F.lit(None).cast(POSITION_TYPE)
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except Exception:
        return F.lit(None).cast(POSITION_TYPE)
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def as_line_list(df: DataFrame) -> DataFrame:
    """Provenance columns plus every sheet column as text (absent ones NULL)."""
    pos = _position(df)
    present = {normalise_header(c): c for c in df.columns}
    cols = [
        F.col("source_file").cast("string").alias("source_file"),
        F.col("row_no").cast("bigint").alias("row_no"),
        F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
    ]
    for c in LINE_LIST_COLUMNS:
        cols.append((F.col(present[c]).cast("string") if c in present else F.lit(None).cast("string")).alias(c))
    cols.append(pos.alias("line_pos"))
    return df.select(*cols)
