"""As-of "latest value at each month" without a calendar x events theta join.

Events are first compacted to one row per (key, month). A window per key carries
the latest non-NULL value of each kind forward (``last(..., ignorenulls)``), and
each event row is then exploded over the months until the key's next event row,
the end of the report, or a horizon, whichever comes first. Every output month
is produced once, by the latest event row at or before it.

With ``horizon=h`` a carried value older than ``h`` months is NULLed and a month
more than ``h - 1`` months after the latest event gets no row at all; monthly
indicators treat a value 12 or more months old exactly like no value, so
``horizon=12`` is exact for them and bounds the output to 12 rows per event row
instead of (events x months). ``horizon=None`` carries without limit.

Because events are compacted per month before the window, the per-key state is
bounded by the number of calendar months, even for a key that holds a large
share of all raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(
    events: DataFrame,
    key: str,
    idx: str,
    carried: Sequence[str],
    last_idx: int | Column,
    first_idx: int | Column | None = None,
    horizon: int | None = None,
    keep: Sequence[str] = (),
    out_idx: str = "ref_idx",
) -> DataFrame:
    """Carry ``carried`` columns of ``events`` forward month by month.

    ``events``: one row per (``key``, ``idx``) with ``idx`` an integer month
    index; each carried column is a struct with an int field ``at`` (the month
    index of its event) or NULL when that kind has no event in the month.
    ``keep``: columns constant per key (e.g. patient attributes) passed through.
    Output: (``key``, ``out_idx``, ``<idx>`` = month of the latest event row,
    ``keep``..., ``carried``...) for months in [first_idx, last_idx].
    """
    last = F.lit(last_idx) if isinstance(last_idx, int) else last_idx
    w = Window.partitionBy(key).orderBy(idx)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(key), F.col(idx), *[F.col(k) for k in keep]]
    cols += [F.last(c, ignorenulls=True).over(upto).alias(c) for c in carried]
    cols.append(F.lead(idx).over(w).alias("_next_idx"))
    if first_idx is not None:
        cols.append((F.lit(first_idx) if isinstance(first_idx, int) else first_idx).alias("_first_idx"))
    stepped = events.select(*cols)

    hi = F.least(F.coalesce(F.col("_next_idx") - 1, last), last)
    if horizon is not None:
        hi = F.least(hi, F.col(idx) + (horizon - 1))
    lo = F.col(idx)
    if first_idx is not None:
        lo = F.greatest(lo, F.col("_first_idx"))
    months = F.when(lo <= hi, F.sequence(lo, hi))
    out = stepped.select(
        key, F.explode(months).alias(out_idx), idx, *keep, *carried
    )
    if horizon is not None:
        out = out.select(
            key,
            out_idx,
            idx,
            *keep,
            *[F.when(F.col(f"{c}.at") > F.col(out_idx) - horizon, F.col(c)).alias(c) for c in carried],
        )
    return out


def stamp(at: Column, **fields: Column) -> Column:
    """A carried value: struct of its month index ``at`` and the given fields."""
    return F.struct(at.alias("at"), *[v.alias(k) for k, v in fields.items()])
