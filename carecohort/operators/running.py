"""Running membership counts per unit and month, without a calendar join.

Members (patients) enter a unit in a start month and may leave after a stop
month. Their +1 / -1 changes are summed per (unit, month), accumulated with a
window per unit, and each change row is exploded over the months until the
unit's next change, so no (unit x calendar) grid is joined. The work is
proportional to the number of (unit, month) pairs with a change, and the large
member table is only touched by one map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_counts(
    members: DataFrame,
    unit: str,
    start: str,
    last_idx: int,
    stop: str | None = None,
    out_idx: str = "ref_idx",
) -> DataFrame:
    """Per (``unit``, month) from a unit's first start to ``last_idx``:
    ``active`` = members with start <= month (<= stop, if given) and
    ``added`` = members whose start is that month.

    ``start``/``stop`` are integer month indexes; ``stop`` is the last month a
    member counts (inclusive). Months where ``active`` is 0 are left out when
    ``stop`` is given; without ``stop`` every month after the first start has a row.
    """
    m = members.filter(F.col(start) <= F.lit(last_idx))
    if stop is not None:
        m = m.filter(F.col(stop).isNull() | (F.col(stop) >= F.col(start)))
    plus = m.select(F.col(unit), F.col(start).alias("_at"), F.lit(1).alias("_delta"), F.lit(1).alias("_added"))
    parts = plus
    if stop is not None:
        minus = m.filter(F.col(stop).isNotNull() & (F.col(stop) < F.lit(last_idx))).select(
            F.col(unit), (F.col(stop) + 1).alias("_at"), F.lit(-1).alias("_delta"), F.lit(0).alias("_added")
        )
        parts = plus.unionByName(minus)
    changes = parts.groupBy(unit, "_at").agg(
        F.sum("_delta").cast("long").alias("_delta"), F.sum("_added").cast("long").alias("_added")
    )
    w = Window.partitionBy(unit).orderBy("_at")
    stepped = changes.select(
        unit,
        "_at",
        "_added",
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active"),
        F.lead("_at").over(w).alias("_next"),
    )
    hi = F.least(F.coalesce(F.col("_next") - 1, F.lit(last_idx)), F.lit(last_idx))
    out = stepped.select(
        unit,
        F.explode(F.when(F.col("_at") <= hi, F.sequence(F.col("_at"), hi))).alias(out_idx),
        "_at",
        "_added",
        "active",
    ).select(
        unit,
        out_idx,
        "active",
        F.when(F.col(out_idx) == F.col("_at"), F.col("_added")).otherwise(F.lit(0)).cast("long").alias("added"),
    )
    if stop is not None:
        out = out.filter(F.col("active") > 0)
    return out


def window_sum(df: DataFrame, unit: str, idx: str, value: str, months: int) -> Column:
    """Sum of ``value`` over the ``months`` months ending at ``idx`` (inclusive), per unit."""
    w = Window.partitionBy(unit).orderBy(idx).rangeBetween(-(months - 1), 0)
    return F.sum(value).over(w)
