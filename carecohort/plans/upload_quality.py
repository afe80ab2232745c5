"""Reports on what facilities upload: missing months, late visits, faulty cells and patient ids that several people share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort.functions.dates import index_of_date, month_index, month_of_index, parse_text_date
from carecohort.functions.readings import clean_reading
from carecohort.functions.text import comparable_name, patient_key
from carecohort.plans.ingest import encounter_writes, stage_rows
from carecohort.plans.line_list import accepted_rows, clean_rows, is_blank, spread
from carecohort.sources.line_list import as_line_list
from carecohort.tables import Tables


def facility_monthly_uploads(t: Tables, as_of: dt.date) -> DataFrame:
    """Files, rows and patients per facility and month, from its first upload to the as-of month.

    Months without an upload count zero; ``months_since_upload`` tells how long
    the facility has been behind. A facility is a (district, facility) pair of
    names, compared without regard to case and outer spaces.
    """
    end = index_of_date(as_of)
    name = lambda c: F.trim(F.lower(c))
    uploads = (
        accepted_rows(clean_rows(t.line_list))
        .select(name("level_2").alias("district"), name("level_3").alias("facility"), month_index("uploaded_at").alias("month"), "source_file", "patient_id")
        .where(F.col("month") <= end)
        .groupBy("district", "facility", "month")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count("*").alias("accepted_rows"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    # each upload month also stands for the silent months until the next one
    following = F.lead("month", 1, end + 1).over(Window.partitionBy("district", "facility").orderBy("month"))
    months = uploads.withColumn("_next", following).withColumn("ref", F.explode(F.sequence("month", F.col("_next") - 1)))
    since = F.col("ref") - F.col("month")
    counted = lambda c: F.when(since == 0, F.col(c)).otherwise(0).alias(c)
    return months.select(
        "district",
        "facility",
        month_of_index("ref").alias("ref_month"),
        *map(counted, ("files", "accepted_rows", "patients")),
        since.cast("int").alias("months_since_upload"),
    )


def patient_identity_conflicts(t: Tables) -> DataFrame:
    """Patient ids whose accepted rows hold more than one name or birth date, with how much they differ.

    A placeholder id may hold a large share of all rows: distinct values are
    reduced before the shuffle, so its rows never meet in one task.
    """
    rows = accepted_rows(clean_rows(t.line_list)).select(
        "patient_id",
        comparable_name("patient_name").alias("name"),
        "birth_date",
        F.nullif(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit("")).alias("phone"),
        comparable_name("level_3").alias("facility"),
    )
    found = rows.groupBy("patient_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("birth_date").alias("birth_dates"),
        F.count_distinct("phone").alias("phones"),
        F.count_distinct("facility").alias("facilities"),
    )
    return found.where("names > 1 or birth_dates > 1")


#: Sheet columns whose cells are checked, by what they should hold.
DATE_CELLS = ("tgl_lahir", "kunjungan_terakhir", "tgl_kunjungan_ht", "tgl_kunjungan_dm", "tgl_terjadwal", "tgl_panggilan")
READING_CELLS = ("sistole", "diastole", "gula_darah")


def line_list_cell_errors(t: Tables) -> DataFrame:
    """Cells of accepted rows whose date or reading is lost ('unreadable') or turned into another number ('misread').

    A reading is misread if its digits and points do not stand side by side in
    the cell ('120/80' reads 12080) or follow a minus sign. Empty cells and
    'nan' are no errors. Repeated rows repeat their errors.
    """
    rows = spread(as_line_list(t.line_list)).where(
        ~is_blank() & parse_text_date("tanggal_pendaftaran").isNotNull() & patient_key("nik").isNotNull()
    )
    filled = lambda c: ~F.lower(F.trim(c)).isin("", "nan")

    def misread(c: str) -> Column:
        kept = F.regexp_replace(c, "[^0-9.]", "")
        return ~F.contains(F.col(c), kept) | F.contains(F.col(c), F.concat(F.lit("-"), kept))

    problems = {c: F.when(parse_text_date(c).isNull(), "unreadable") for c in DATE_CELLS}
    problems |= {c: F.when(clean_reading(c).isNull(), "unreadable").when(misread(c), "misread") for c in READING_CELLS}
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(filled(c), p).alias("problem")) for c, p in problems.items()))
    faulty = F.filter(cells, lambda cell: cell["problem"].isNotNull())
    return rows.select("source_file", "row_no", "uploaded_at", F.inline(faulty))


def late_visit_estimates(t: Tables, as_of: dt.date) -> DataFrame:
    """Visits per district and month, with the number to expect once late line lists are in.

    Older months show how visits keep coming in: ``growth`` of a delay is by how
    much a month's visits grew from the month before that delay to it, over all
    districts and all months old enough to tell. A month's expected visits are
    those known, times the growth of every delay it has not reached yet. Visits
    dated before the first upload or after their own upload month are left out,
    as is what was uploaded in the as-of month, which is not over.
    """
    last = index_of_date(as_of) - 1
    rows = stage_rows(t.line_list).withColumn("upload", month_index("uploaded_at")).where(F.col("upload") <= last)
    first_seen = F.min(F.struct("ord", "upload", F.trim(F.lower("level_2")).alias("district")))
    visits = encounter_writes(rows, keep=("upload", "level_2")).groupBy("patient_id", "encounter_date").agg(first_seen.alias("seen"))
    month = month_index("encounter_date")
    counted = (
        visits.select("seen.district", month.alias("month"), (F.col("seen.upload") - month).alias("delay"))
        .where((F.col("delay") >= 0) & (F.col("month") >= rows.agg(F.min("upload")).scalar()))
        .groupBy("district", "month", "delay")
        .agg(F.count("*").alias("visits"))
    )
    # a visit counts for its month from its own delay up to the month's age; months by delays are few rows
    known = counted.groupBy("month", "delay").agg(F.sum("visits").alias("visits")).select(
        "delay", "visits", F.explode(F.sequence("delay", F.lit(last) - F.col("month"))).alias("at")
    )
    growth = known.where("at > 0").groupBy("at").agg(
        (F.sum("visits") / F.sum(F.when(F.col("delay") < F.col("at"), F.col("visits")))).alias("growth")
    )
    # months of an age have yet to grow by every later delay
    to_come = growth.select(F.explode(F.sequence(F.lit(0), F.col("at") - 1)).alias("age"), F.coalesce("growth", F.lit(1.0)).alias("growth"))
    to_come = to_come.groupBy("age").agg(F.product("growth").alias("factor"))
    per_month = counted.groupBy("district", "month").agg(F.sum("visits").alias("visits")).withColumn("age", F.lit(last) - F.col("month"))
    return per_month.join(F.broadcast(to_come), "age", "left").select(
        "district",
        month_of_index("month").alias("visit_month"),
        "visits",
        (F.col("visits") * F.coalesce("factor", F.lit(1.0))).alias("expected_visits"),
    )
