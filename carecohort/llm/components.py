"""Connected components of a link table that may hold billions of rows.

Links are first contracted batch by batch inside their tasks, then joined into
stars by alternating large-star and small-star steps. Each step is an aggregate
that combines map-side plus an equi-join, so no node's links ever meet in one
task, and each round is checkpointed, so plans stay short and a lost executor
costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) of every node named by the links a-b; the root is the smallest node reachable."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while len(u):
        hi, lo = np.maximum(label[u], label[v]), np.minimum(label[u], label[v])
        np.minimum.at(label, hi, lo)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[u] != label[v]
        u, v = u[apart], v[apart]
    return nodes, nodes[label]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root = local_roots(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        own = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(root[own])], ["hi", "lo"])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node to itself are ignored; repeated links change nothing; an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    ends = links.select(x.alias("a"), y.alias("b")).where("a <> b")
    stars = ends.mapInArrow(_contract, "hi long, lo long").distinct().checkpoint()
    before = _signature(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _signature(stars: DataFrame) -> tuple[int, int | None]:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return row[0], row[1]


def _large_star(e: DataFrame) -> DataFrame:
    """Larger neighbours of a node move to its smallest neighbour."""
    ends = e.select(F.col("lo").alias("u"), F.col("lo").alias("v")).union(e.select("hi", "lo"))
    least = ends.groupBy("u").agg(F.min("v").alias("m"))
    return e.join(least, e["lo"] == least["u"]).select("hi", F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = e.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least).distinct()
