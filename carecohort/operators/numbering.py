"""Consecutive numbers for the rows of a distributed table.

Rows are dealt to tasks by ranges of the sort key and sorted there. A row's number
is its place in its task plus the number of rows in the tasks before it, so no
task sees more than its own range and only one count per task reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir

#: Bits of ``monotonically_increasing_id`` that hold the place within a partition.
PLACE_BITS = 33


def number_rows(df: DataFrame, name: str, *order: str | Column, start: int = 1) -> DataFrame:
    """``df`` with consecutive numbers from ``start`` in the given order, in the column ``name``.

    Rows that tie in ``order`` get different numbers in no fixed order, so give an
    order without ties where a rerun must number alike. An empty table stays empty.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # written out, since ranges are sampled: every later read must see the same rows in the same places
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    at = F.monotonically_increasing_id()
    counts = {r["part"]: r["count"] for r in placed.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = sorted(counts)
    before = accumulate((counts[p] for p in parts[:-1]), initial=start) if parts else ()
    offsets = spark.createDataFrame(list(zip(parts, before)), "_part long, _before long")
    numbered = placed.withColumn("_place", at)
    return (
        numbered.join(F.broadcast(offsets), F.shiftright("_place", PLACE_BITS) == F.col("_part"))
        .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
        .drop("_place", "_part", "_before")
    )


def with_serial_ids(new: DataFrame, stored: DataFrame, *order: str, name: str = "id") -> DataFrame:
    """``new`` rows with ids that follow the largest id of ``stored``: unique by construction, the same in a rerun."""
    return number_rows(new, name, *order, start=(stored.agg(F.max(name)).first()[0] or 0) + 1)
