"""Ingest line-list files as they arrive in an upload folder.

A file-source stream picks up new files; each micro-batch is applied with the
batch upserts (:func:`run_ingest`), and the seven clinical tables are written as
new versions of the table store. The stream's checkpoint records which files
were read; the store records which batch ids were applied, so a batch replayed
after a failure is skipped. A stop between the two is harmless: every upsert is
order-aware and re-applying the same rows changes nothing, and the quarantine
and audit rows of a batch replace those that an earlier try of it left. The
final tables equal one batch ingestion of all files in arrival order, however
the files were grouped into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carecohort.plans.ingest import run_ingest
from carecohort.sources import sheets
from carecohort.sources.line_list import LINE_LIST_COLUMNS
from carecohort.sources.store import TableStore
from carecohort.tables import Tables

APPLIED_BATCHES = "applied_batches"

LINE_LIST_SCHEMA = ", ".join(
    ["source_file string", "row_no bigint", "uploaded_at timestamp_ntz"] + [f"{c} string" for c in LINE_LIST_COLUMNS]
)

#: What arrives: file format, schema, reader options.
ARRIVALS = {
    "line_list": ("parquet", LINE_LIST_SCHEMA, {}),  # typed columns with their provenance
    "sheet_rows": ("parquet", sheets.SHEET_ROWS_SCHEMA, {}),  # whole sheets as lists of cells
    "csv": ("csv", sheets.CSV_SCHEMA, sheets.CSV_OPTIONS),  # one sheet per file, by its own header row
}


def _arriving(stream: DataFrame, kind: str) -> DataFrame:
    """What must be taken from the file scan itself, before rows reach a micro-batch."""
    if kind == "csv":
        return sheets.csv_cells(stream)
    if kind == "sheet_rows":
        return stream
    # position of each row in its file: rows sharing upload time, file and row number apply as delivered
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return stream.withColumn("line_pos", position)


def arriving_line_lists(
    spark: SparkSession, upload_dir: str, max_files_per_trigger: int | None = None, kind: str = "line_list"
) -> DataFrame:
    """What arrives in ``upload_dir``, as a stream."""
    fmt, schema, options = ARRIVALS[kind]
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _arriving(reader.format(fmt).load(upload_dir), kind)


def _line_list_rows(batch: DataFrame, kind: str) -> DataFrame:
    if kind == "csv":
        return sheets.as_uploaded_rows(sheets.numbered(batch))
    return sheets.as_uploaded_rows(batch) if kind == "sheet_rows" else batch


def _applied(store: TableStore, batch_id: int) -> bool:
    if not store.exists(APPLIED_BATCHES):
        return False
    return not store.read(APPLIED_BATCHES).filter(F.col("batch_id") == batch_id).isEmpty()


def apply_batch(base: Tables, store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch once (a replayed batch id is skipped)."""
    if _applied(store, batch_id):
        return
    run_ingest(base, batch, store, batch=batch_id)
    spark = batch.sparkSession
    done = spark.createDataFrame([(batch_id,)], "batch_id long")
    if store.exists(APPLIED_BATCHES):
        done = store.read(APPLIED_BATCHES).unionByName(done)
    store.write(APPLIED_BATCHES, done)


def start_line_list_stream(
    spark: SparkSession,
    upload_dir: str,
    base: Tables,
    store_root: str,
    checkpoint_dir: str,
    kind: str = "line_list",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over ``upload_dir``; tables go to ``store_root``.

    ``kind`` names what arrives (see :data:`ARRIVALS`).
    """
    store = TableStore(spark, store_root)
    stream = arriving_line_lists(spark, upload_dir, max_files_per_trigger, kind)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(base, store, _line_list_rows(df, kind), batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"line_list_ingest_{abs(hash(store_root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
