"""Interval numbers of a hierarchy, so that "below this node" is a range test.

Nodes are numbered in the order of their paths from the top. A path sorts before
the paths that go on from it, so everything below a node has consecutive
numbers, and a node needs only the first and the last of them. Rows that carry
their node's place can then be filtered by two comparisons, without any table of
(node, descendant) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.operators.closure import END_LOOP, ancestor_paths
from carecohort.operators.numbering import number_rows


def tree_intervals(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """(node, place, first, last) of every node; those below it, itself included, have places ``first`` to ``last``.

    Places are consecutive from 1 and the same in a rerun. A parent that names no
    node counts as the top. Nodes whose parents form a loop are all below each
    other and share one interval. An empty table gives no rows.
    """
    paths = ancestor_paths(nodes, node, parent)
    # a loop stands at the top of everything that leads into it, as one group in a fixed order
    loop_at = F.when(F.col("end") == END_LOOP, F.array_position("path", F.col("closing_id")).cast("int"))
    below_loop = F.slice("path", 1, loop_at - 1)
    loop = F.sort_array(F.slice("path", loop_at, F.size("path")))
    from_top = F.when(loop_at.isNull(), F.reverse("path")).otherwise(F.concat(loop, F.reverse(below_loop)))
    placed = number_rows(paths.select("node", "path", from_top.alias("_from_top")), "place", "_from_top", "node")
    bounds = placed.select("place", F.explode("path").alias("node")).groupBy("node").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return placed.select("node", "place").join(bounds, "node")
