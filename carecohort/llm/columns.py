"""Small Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    A plain column would be written out at each use, inside lambdas even once per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows; else the planner shuffles it.

    The rows are counted, so ``table`` should be checkpointed and its rows a few numbers wide.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
