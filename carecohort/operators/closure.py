"""Ancestor paths of a parent relation, for hierarchies of any depth.

Every node walks up its parent chain one step per join, carrying the path
walked so far as an array; a walk ends at a root (no parent), at a parent that
names no node, or when the next parent is already on the path (a cycle), so
every walk is finite and each ancestor appears once. The frontier keeps one
row per node, so each step is a join of the node set with the (id, parent)
map; no self-join of pairs ever grows the data. Steps are chained lazily in
batches and a single emptiness check per batch decides whether another batch
is needed; the batch result is checkpointed before the next batch, so plans
stay short and a lost executor does not redo earlier batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir

STEPS_PER_BATCH = 8

END_ROOT = "root"
END_MISSING_PARENT = "missing_parent"
END_LOOP = "loop"


def ancestor_paths(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """One row per node: ``node``, ``path`` (array: the node, its parent, ...),
    ``end`` ('root', 'missing_parent' or 'loop') and ``closing_id`` (for a loop,
    the parent already on the path)."""
    links = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_parent"))
    known = nodes.select(F.col(node).alias("_known"))
    links = links.join(known, F.col("_parent") == F.col("_known"), "left").select(
        "_id", "_parent", F.col("_known").isNotNull().alias("_parent_known")
    )
    walk = nodes.select(
        F.col(node).alias("node"),
        F.array(F.col(node)).alias("path"),
        F.col(node).alias("_cur"),
        F.lit(None).cast("string").alias("end"),
        F.lit(None).cast(nodes.schema[node].dataType).alias("closing_id"),
    )
    batch = 0
    while True:
        for _ in range(STEPS_PER_BATCH):
            walk = _step(walk, links)
        batch += 1
        if batch == 1:
            walk = walk.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            ensure_checkpoint_dir(nodes.sparkSession)
            walk = walk.checkpoint(eager=True)
        if walk.filter(F.col("end").isNull()).isEmpty():
            return walk.select("node", "path", "end", "closing_id")


def _step(walk: DataFrame, links: DataFrame) -> DataFrame:
    j = walk.join(links, walk["_cur"] == links["_id"], "left")
    open_ = F.col("end").isNull()
    p = F.col("_parent")
    end = (
        F.when(~open_, F.col("end"))
        .when(p.isNull(), F.lit(END_ROOT))
        .when(~F.col("_parent_known"), F.lit(END_MISSING_PARENT))
        .when(F.array_contains("path", p), F.lit(END_LOOP))
    )
    advance = open_ & end.isNull()
    return j.select(
        "node",
        F.when(advance, F.concat("path", F.array(p))).otherwise(F.col("path")).alias("path"),
        F.when(advance, p).otherwise(F.col("_cur")).alias("_cur"),
        end.alias("end"),
        F.when(open_ & (end == END_LOOP), p).otherwise(F.col("closing_id")).alias("closing_id"),
    )


def ancestor_pairs(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """(node, ancestor, depth) for every node and each node on its path (itself at depth 0)."""
    paths = ancestor_paths(nodes, node, parent)
    return paths.select("node", F.posexplode("path").alias("depth", "ancestor"))
