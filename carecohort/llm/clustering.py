"""k-means on whole-number vectors through products that are kept and updated.

Every vector keeps its exact product with every centroid. When a centroid moves,
only the components that changed are multiplied again and added to the product;
the nearest centroid then follows from the products and the squared lengths. All
numbers are whole, so the result does not depend on how rows are dealt to tasks.

A round reads the table of the round before, written to the checkpoint folder,
and sums its vectors per cluster within each task. Only ``clusters`` x ``width``
numbers ever reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.vectors import finite, matrix, whole_numbers

STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def update_products(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> None:
    """Adds what a change of the centroids (centroid, component) adds to the products (vector, centroid)."""
    for centroid, moved in enumerate(change):
        at = np.flatnonzero(moved)
        if len(at):
            products[:, centroid] += vectors[:, at] @ moved[at]


def _reassign(before: np.ndarray, after: np.ndarray):
    """Products, nearest centroid and distance of every vector once the centroids have moved."""
    change, lengths = after - before, (after**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), after.shape[1])
            products = matrix(batch.column("products"), len(after))
            update_products(products, vectors, change)
            gaps = lengths - 2 * products
            nearest = gaps.argmin(1)  # the first of equal ones
            distance = gaps[np.arange(len(gaps)), nearest] + (vectors**2).sum(1)
            ends = pa.array(np.arange(len(products) + 1) * len(after), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("vector"),
                    pa.ListArray.from_arrays(ends, pa.array(products.reshape(-1))),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distance),
                ],
                ["vec_id", "vector", "products", "cluster", "distance"],
            )

    return run


def _cluster_sums(clusters: int, width: int):
    """One row per cluster and task: the number of its vectors and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, width), np.int64)
        for batch in batches:
            vectors, own = matrix(batch.column("vector"), width), batch.column("cluster").to_numpy()
            counts += np.bincount(own, minlength=clusters)
            for c in np.unique(own):
                sums[c] += vectors[own == c].sum(0)
        ends = pa.array(np.arange(clusters + 1) * width, pa.int32())
        listed = pa.ListArray.from_arrays(ends, pa.array(sums.reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters)), pa.array(counts), listed], ["cluster", "n", "sums"])

    return run


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = state.select("vector", "cluster").mapInArrow(_cluster_sums(*centroids.shape), "cluster long, n long, sums array<long>")
    total = sums.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
    out = centroids.copy()
    for row in total.agg(F.sum("n").alias("n"), F.sum("part").alias("sum")).where("n > 0").collect():
        out[row["cluster"], row["at"]] = row["sum"] // row["n"]
    return out


def cluster_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Vectors with another number of components than ``width``, or with NULL or
    non-finite ones, are left out. Components count as ``floor(scale * x)``. The
    centroids start as the vectors with the smallest SHA-256 of ``seed:id``; fewer
    vectors than ``clusters`` make fewer centroids, none an empty result. After
    ``rounds`` rounds of moving the centroids, vectors are assigned once more.
    Distances are squared; of equally near centroids the first wins. An inertia
    beyond a long is NULL. Repeated rows count each; rows with a NULL id are
    clustered like others but start no centroid before those with one.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col(vector_col)
    rows = embeddings.where(finite(vector) & (F.size(vector) == width))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters)
    start = [r[0] for r in first.select(whole_numbers(F.col("vector"), scale)).collect()]
    centroids = np.array(start, np.int64).reshape(-1, width)

    no_products = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = rows.select("vec_id", whole_numbers(F.col("vector"), scale).alias("vector"), no_products.alias("products"))
    if not len(centroids):
        state = state.select("vec_id", "vector", "products", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    else:
        state = state.mapInArrow(_reassign(np.zeros_like(centroids), centroids), STATE).checkpoint()
        for _ in range(rounds):
            moved = _moved(state, centroids)
            state = state.mapInArrow(_reassign(centroids, moved), STATE).checkpoint()
            centroids = moved

    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    named = embeddings.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    per_cluster = state.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = state.agg(F.try_sum("distance")).first()[0]
    facts = per_cluster.join(F.broadcast(named), "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return state.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
