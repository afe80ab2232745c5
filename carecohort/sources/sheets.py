"""Uploaded sheets, each read by its own header row.

Facilities name, order and omit columns as they like, so a sheet's lines are
first kept as lists of cells and matched to columns afterwards: the header row
of each sheet gives the place of every column, and a join on the sheet hands
these places to its lines. No sheet affects the rows of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecohort.sources.line_list import LINE_LIST_COLUMNS

#: Cells read from a line of a CSV sheet; the widest sheets have about thirty. A wider line is an error.
CSV_CELLS = 256
#: ``_line`` holds the text of lines that do not have exactly so many cells.
CSV_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"', "columnNameOfCorruptRecord": "_line"}
CSV_SCHEMA = ", ".join([*(f"c{i} string" for i in range(CSV_CELLS)), "_line string"])
SHEET_ROWS_SCHEMA = "row_id bigint, source_file string, uploaded_at timestamp_ntz, cells array<string>"


def header_name(cell: Column) -> Column:
    """Lower case; each run of characters outside [a-z0-9_] becomes '_'; '_' trimmed at both ends."""
    return F.regexp_replace(F.regexp_replace(F.lower(cell), "[^a-z0-9_]+", "_"), "^_+|_+$", "")


def sheet_table(lines: DataFrame) -> DataFrame:
    """(source_file, row_id, uploaded_at, sheet columns) of every data line with a first cell.

    ``lines`` holds ``row_id``, ``source_file``, ``uploaded_at`` and ``cells``. A
    sheet's line with the smallest ``row_id`` is its header row; of equal names the
    leftmost counts. Columns that the sheet lacks and cells that the line lacks are NULL.
    """
    heads = lines.groupBy("source_file", "uploaded_at").agg(F.min(F.struct("row_id", "cells")).alias("_head"))
    names = F.transform("_head.cells", header_name)
    places = F.struct(*[F.array_position(names, c).alias(c) for c in LINE_LIST_COLUMNS])
    heads = heads.select(
        F.col("source_file").alias("_file"), F.col("uploaded_at").alias("_at"), F.col("_head.row_id").alias("_head_id"), places.alias("_place")
    )
    same_sheet = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("uploaded_at").eqNullSafe(F.col("_at"))
    data = lines.where(F.get("cells", F.lit(0)).isNotNull()).join(heads, same_sheet).where("row_id > _head_id")
    cell = lambda c: F.get("cells", (F.col(f"_place.{c}") - 1).cast("int")).alias(c)
    return data.select("source_file", "row_id", "uploaded_at", *map(cell, LINE_LIST_COLUMNS))


def as_uploaded_rows(lines: DataFrame) -> DataFrame:
    """The lines of sheets as line-list rows. No row counts as blank: an absent region means the top unit."""
    return (
        sheet_table(lines)
        .withColumnRenamed("row_id", "row_no")
        .withColumn("wilayah", F.coalesce("wilayah", F.lit("")))
        .withColumn("line_pos", F.struct(F.col("source_file").alias("file"), F.col("row_no").alias("row")))
    )


def cell_count(line: Column) -> Column:
    """Cells of a CSV line up to the last one that is not empty."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "x")
    return F.length(F.regexp_replace(F.regexp_replace(unquoted, r"[,\s]+$", ""), "[^,]+", "")) + 1


def csv_cells(raw: DataFrame) -> DataFrame:
    """Lines read by :data:`CSV_SCHEMA` with the file they come from: (source_file, uploaded_at, cells).

    Fails on a line with content beyond the last cell that is read, and names its file.
    """
    cells = F.array(*[f"c{i}" for i in range(CSV_CELLS)])
    too_wide = F.concat(F.lit(f"more than {CSV_CELLS} cells in a line of "), F.col("_metadata.file_name"))
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.when(cell_count(F.col("_line")) > CSV_CELLS, F.raise_error(too_wide)).otherwise(cells).alias("cells"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Add ``row_id``, increasing down each file: a CSV file with line breaks in its cells is never split."""
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def read_csv_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Line-list rows of the CSV sheets in a folder; upload time is the file's modification time."""
    return as_uploaded_rows(numbered(csv_cells(spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path))))
