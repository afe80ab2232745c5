"""Cleaning and validating uploaded line-list rows.

* ``clean_line_list``: every non-blank row (first sheet column, ``wilayah``,
  not NULL) typed: patient key, dates, readings, call outcome and the six
  hierarchy names with their defaults.
* ``line_list_rejects``: the rows ingestion refuses and why ('no_registration_date'
  first, then 'bad_patient_id'), with the national id masked.
* ``ingest_audit_by_file``: per delivery (file and upload time), rows, blank
  rows, rejects by reason and accepted rows.

Row order for every upsert is (``uploaded_at``, ``source_file``, ``row_no``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.functions.dates import parse_text_date
from carecohort.functions.readings import clean_reading
from carecohort.functions.text import mask_digits_but_last, normalise_call_result, patient_key
from carecohort.hierarchy_levels import LINE_LIST_LEVELS
from carecohort.plans.monthly import count_if
from carecohort.sources.line_list import as_line_list

REASON_NO_REGISTRATION = "no_registration_date"
REASON_BAD_PATIENT_ID = "bad_patient_id"

CLEAN_COLUMNS = (
    "source_file", "row_no", "uploaded_at", "patient_id", "patient_name", "gender", "phone_number",
    "birth_date", "registration_date", "last_visit", "htn_followup", "dm_followup",
    "systolic", "diastolic", "sugar_value", "sugar_type", "scheduled_date", "call_date",
    "call_result", "removed_reason", "level_1", "level_2", "level_3", "level_4", "level_5", "level_6",
)

#: Typed date columns and the sheet columns they are read from; those in DAYS have no time of day.
DATE_COLUMNS = {
    "birth_date": "tgl_lahir", "registration_date": "tanggal_pendaftaran", "last_visit": "kunjungan_terakhir",
    "htn_followup": "tgl_kunjungan_ht", "dm_followup": "tgl_kunjungan_dm", "scheduled_date": "tgl_terjadwal", "call_date": "tgl_panggilan",
}
DAYS = ("birth_date", "scheduled_date", "call_date")


def file_order() -> Column:
    """Sort key of the order in which rows are applied; rows sharing upload time,
    file and row number keep the order in which they were delivered."""
    return F.struct("uploaded_at", "source_file", "row_no", "line_pos")


def is_blank(c: str = "wilayah") -> Column:
    return F.col(c).isNull()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the input has
    fewer splits than the cluster's parallelism (e.g. one large sheet file).
    Inputs with many splits are left as they are: no extra shuffle at scale.
    So are streams, whose splits are not known beforehand."""
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


REASON_BLANK = "blank"


def typed_rows(raw: DataFrame) -> DataFrame:
    """Every line-list row typed once: the clean columns, ``reason`` ('blank',
    'no_registration_date', 'bad_patient_id' or NULL when accepted) and the
    masked national id of refused rows. Jobs that need several of the derived views (rejects,
    audit, accepted rows) stage this table once instead of re-parsing."""
    ll = spread(as_line_list(raw))
    sugar = clean_reading("gula_darah")
    sugar_type = F.when(sugar.isNotNull() & (F.coalesce(F.col("jenis_gula_darah"), F.lit("")) == ""), F.lit("RBS")).otherwise(
        F.col("jenis_gula_darah")
    )
    levels = []
    for level, column, default in LINE_LIST_LEVELS:
        value = F.when(F.col(column) != "", F.col(column))
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        levels.append(value.alias(f"level_{level}"))
    # one expression for all date columns: written out for each, the generated code is too long to be compiled
    dates = F.transform(F.array(*DATE_COLUMNS.values()), lambda cell: parse_text_date(cell))
    typed = ll.select(
        "source_file",
        "row_no",
        "uploaded_at",
        patient_key("nik").alias("patient_id"),
        F.col("nama_pasien").alias("patient_name"),
        F.col("jenis_kelamin").alias("gender"),
        F.col("no_telp").alias("phone_number"),
        dates.alias("_dates"),
        clean_reading("sistole").alias("systolic"),
        clean_reading("diastole").alias("diastolic"),
        sugar.alias("sugar_value"),
        sugar_type.alias("sugar_type"),
        normalise_call_result("jenis_hasil").alias("call_result"),
        F.col("alasan_dihapus").alias("removed_reason"),
        *levels,
        is_blank().alias("_blank"),
        "nik",
        "line_pos",
    )
    for k, name in enumerate(DATE_COLUMNS):
        date = F.col("_dates")[k]
        typed = typed.withColumn(name, F.to_date(date) if name in DAYS else date)
    reason = F.when(F.col("_blank"), F.lit(REASON_BLANK)).otherwise(reject_reason())
    typed = typed.withColumn("reason", reason)
    refused = F.col("reason") != REASON_BLANK
    return typed.withColumn("nik_masked", F.when(refused, mask_digits_but_last("nik"))).drop("_blank", "_dates", "nik")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Type the non-blank rows of an all-text line list (see module doc)."""
    return typed_rows(raw.filter(F.col("wilayah").isNotNull())).select(*CLEAN_COLUMNS, "line_pos")


def reject_reason() -> Column:
    return F.when(F.col("registration_date").isNull(), F.lit(REASON_NO_REGISTRATION)).when(
        F.col("patient_id").isNull(), F.lit(REASON_BAD_PATIENT_ID)
    )


def accepted_rows(clean: DataFrame) -> DataFrame:
    """Typed rows that ingestion applies: a registration date and a patient key."""
    return clean.filter(F.col("registration_date").isNotNull() & F.col("patient_id").isNotNull())


def rejects_of(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isin(REASON_NO_REGISTRATION, REASON_BAD_PATIENT_ID)).select(
        "source_file", "row_no", "uploaded_at", "reason", "nik_masked"
    )


def audit_of(typed: DataFrame) -> DataFrame:
    r = F.col("reason")
    return typed.groupBy("source_file", "uploaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(r == REASON_BLANK).alias("blank_rows"),
        count_if(r == REASON_NO_REGISTRATION).alias("rejected_no_registration"),
        count_if(r == REASON_BAD_PATIENT_ID).alias("rejected_bad_patient_id"),
        count_if(r.isNull()).alias("accepted"),
    )


def accepted_of(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "line_pos")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Refused non-blank rows with their reason and the masked national id only."""
    ll = as_line_list(raw)
    masked = ll.filter(~is_blank()).select(
        "source_file", "row_no", "uploaded_at",
        parse_text_date("tanggal_pendaftaran").alias("registration_date"),
        patient_key("nik").alias("patient_id"),
        mask_digits_but_last("nik").alias("nik_masked"),
    )
    return masked.select("source_file", "row_no", "uploaded_at", reject_reason().alias("reason"), "nik_masked").filter(
        F.col("reason").isNotNull()
    )


def audit_by_file(raw: DataFrame) -> DataFrame:
    """Per delivery: rows, blank rows, rejects by reason, accepted; they add up."""
    ll = as_line_list(raw)
    reason = F.when(is_blank(), F.lit(REASON_BLANK)).otherwise(
        F.when(parse_text_date("tanggal_pendaftaran").isNull(), F.lit(REASON_NO_REGISTRATION)).when(
            patient_key("nik").isNull(), F.lit(REASON_BAD_PATIENT_ID)
        )
    )
    return audit_of(ll.select("source_file", "uploaded_at", reason.alias("reason")))
