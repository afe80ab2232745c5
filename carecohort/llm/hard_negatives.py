"""Hard negatives for contrastive training, found behind bounds from segment summaries.

A vector is cut into segments and each segment's mean and deviation are stored.
The product of two segments is the product of their means, give or take the
product of their deviations (times the segment's length), so the summaries bound
the score of two vectors from both sides. Few wide segments are compared first;
what they cannot rule out is compared by more and narrower ones, and exact scores
are computed only for the rest. Scores are whole numbers, so results are exact.

Anchors are compared with all rows in a grid of blocks: each task holds one block
of anchors and one of rows, whatever their number, label or similarity. A first
pass finds every anchor's positives, a second its negatives within the range of
scores that each positive sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.vectors import finite, matrix, whole_numbers

#: Anchors and rows that one task compares.
ANCHOR_BLOCK, ROW_BLOCK = 32_768, 8_192
#: Segments per vector, from coarse to fine.
LEVELS = (4, 16)
#: Anchors, and rows, whose scores are held in memory at once.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 512, 4096
#: Whole numbers below this are exact in double precision.
EXACT = 1 << 53


@dataclass
class Vectors:
    """Vectors with their segment summaries: per level the means and deviations, times the root of the segment's length."""

    values: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(cls, values: np.ndarray) -> "Vectors":
        values = np.pad(values, ((0, 0), (0, -values.shape[1] % LEVELS[-1])))
        parts = [values.reshape(len(values), level, values.shape[1] // level) for level in LEVELS]
        root = [np.sqrt(p.shape[2]) for p in parts]
        return cls(values, [p.mean(2) * r for p, r in zip(parts, root)], [p.std(2) * r for p, r in zip(parts, root)])

    def take(self, at) -> "Vectors":
        return Vectors(self.values[at], [m[at] for m in self.means], [d[at] for d in self.deviations])


def scores_between(a: Vectors, b: Vectors, allowed: np.ndarray, least: np.ndarray, most: np.ndarray):
    """(i, j, score) of the allowed pairs whose exact score lies within ``least[i]`` and ``most[i]``."""
    i, j = np.arange(len(a.values)), np.arange(len(b.values))
    length = lambda v: float(np.abs(v.values).max(initial=0)) ** 2 * v.values.shape[1]
    longest = np.sqrt(length(a) * length(b))
    slack = 1e-9 * longest + 1e-6  # for rounding in the bounds
    for level in range(-1, len(LEVELS)):
        if level >= 0:
            middle, spread = a.means[level] @ b.means[level].T, a.deviations[level] @ b.deviations[level].T
            allowed &= (middle + spread >= least[:, None] - slack) & (middle - spread <= most[:, None] + slack)
        keep_i, keep_j = allowed.any(1), allowed.any(0)
        if not (keep_i.all() and keep_j.all()):
            a, b, allowed = a.take(keep_i), b.take(keep_j), allowed[keep_i][:, keep_j]
            i, j, least, most = i[keep_i], j[keep_j], least[keep_i], most[keep_i]
    kind = float if longest < EXACT else np.int64
    score = a.values.astype(kind) @ b.values.astype(kind).T
    at, to = np.nonzero(allowed & (score >= least[:, None]) & (score <= most[:, None]))
    return i[at], j[to], score[at, to].astype(np.int64)


def best_within(
    anchors: pa.Table, rows: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, want: int
) -> tuple[np.ndarray, ...]:
    """(anchor, slot, row, score) of the best ``want`` rows of every anchor in each of its ranges ``low`` to ``high``.

    Rows have the anchor's label, or another one if not ``same_label``; never the anchor's id.
    """
    labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (anchors, rows)]), return_inverse=True)[1]
    own, other = labels[: len(anchors)], labels[len(anchors) :]
    own_id, other_id = anchors["id"].to_numpy(), rows["id"].to_numpy()
    width = max(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() for t in (anchors, rows))
    a, b = (Vectors.of(matrix(t["vector"], max(width, 1))) for t in (anchors, rows))
    slots, found = low.shape[1], []
    by_label = np.argsort(own, kind="stable")  # so that few labels meet at once
    for part in np.split(by_label, range(ANCHORS_AT_ONCE, len(by_label), ANCHORS_AT_ONCE)):
        some, floor, ceiling = a.take(part), low[part].copy(), high[part]
        best = np.empty((4, 0), np.int64)  # anchor, slot, row, score
        start, step = 0, 256  # the first rows set the bar for the others
        while start < len(rows):
            stop = start + step
            allowed = (own[part][:, None] == other[None, start:stop]) == same_label
            allowed &= own_id[part][:, None] != other_id[None, start:stop]
            i, j, score = scores_between(some, b.take(slice(start, stop)), allowed, floor.min(1), ceiling.max(1))
            slot, pair = np.nonzero((score >= floor[i].T) & (score <= ceiling[i].T))
            best = np.concatenate([best, np.stack([i[pair], slot, j[pair] + start, score[pair]])], 1)
            best = best[:, np.lexsort((other_id[best[2]], -best[3], best[1], best[0]))]
            group = best[0] * slots + best[1]
            rank = np.arange(len(group)) - np.searchsorted(group, group)
            best, last = best[:, rank < want], best[:, rank == want - 1]
            floor[last[0], last[1]] = last[3]
            start, step = stop, min(2 * step, ROWS_AT_ONCE)
        found.append(np.concatenate([part[best[:1]], best[1:]]))
    return tuple(np.concatenate(found, 1))


def _positives(want: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["id", "positive", "score"]
        if not (len(anchors) and len(rows)):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        bound = np.full((len(anchors), 1), 1 << 62)
        i, _, j, score = best_within(anchors, rows, -bound, bound, True, want)
        return pa.table([anchors["id"].to_numpy()[i], rows["id"].to_numpy()[j], score], names)

    return run


def _negatives(want: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["id", "slot", "negative", "score"]
        if not (len(anchors) and len(rows)):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        sizes = np.diff(anchors["scores"].combine_chunks().offsets.to_numpy())
        of_positive = matrix(anchors["scores"])
        there = np.arange(of_positive.shape[1]) < sizes[:, None]
        least = np.where(there, -(-low * of_positive // 100), 1 << 61)
        most = np.where(there, high * of_positive // 100, -(1 << 61))
        i, slot, j, score = best_within(anchors, rows, least, most, False, want)
        return pa.table([anchors["id"].to_numpy()[i], slot, rows["id"].to_numpy()[j], score], names)

    return run


def _compared(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, task, schema: str) -> DataFrame:
    """``task`` on every pair of a block of anchors and a block of rows."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("to_rows", every(row_blocks)).groupBy(F.col("block"), F.col("to_rows"))
    right = rows.withColumn("to_anchors", every(anchor_blocks)).groupBy(F.col("to_anchors"), F.col("block"))
    return left.cogroup(right).applyInArrow(task, schema)


def _first(found: DataFrame, want: int, row: str, *keys: str) -> DataFrame:
    """The best ``want`` rows of each key with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): training triples of every anchor.

    The score of two rows is the product of their vectors, whose components
    count as ``floor(scale * x)``; shorter vectors are filled up with zeros. An
    anchor's positives are its ``positives`` best other rows of the same label.
    For each of them come the ``negatives`` best rows of other labels that score
    between ``low`` and ``high`` percent of the positive; of equal scores the
    smaller id is first. Too few rows give fewer triples, an anchor without
    positives none.

    Rows with a NULL id, label or vector, or a NULL or non-finite component,
    take no part. Repeated rows count each as positive or negative; an anchor
    that repeats counts once, with its least label and vector, and a row with
    the anchor's id is never its partner.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vector = F.col(vector_col)
    usable = embeddings.where(finite(vector) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = usable.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        whole_numbers(vector, scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).checkpoint()
    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asked = asked.checkpoint()
    anchor_blocks, row_blocks = (max(1, -(-t.count() // size)) for t, size in ((asked, ANCHOR_BLOCK), (rows, ROW_BLOCK)))
    block = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    rows = rows.select("id", "label", "vector", block(row_blocks).alias("block"))
    asked = asked.withColumn("block", block(anchor_blocks))

    found = _compared(asked, rows, anchor_blocks, row_blocks, _positives(positives), "id long, positive long, score long")
    near = _first(found, positives, "positive", "id").groupBy("id")
    near = near.agg(F.array_sort(F.collect_list(F.struct("rank", "positive", "score"))).alias("near"))
    asked = asked.join(near, "id").withColumn("scores", F.col("near.score")).checkpoint()

    schema = "id long, slot long, negative long, score long"
    found = _compared(asked.drop("near"), rows, anchor_blocks, row_blocks, _negatives(negatives, low, high), schema)
    best = _first(found, negatives, "negative", "id", "slot").join(asked.select("id", "near"), "id")
    positive = F.get("near", F.col("slot").cast("int"))
    return best.select(
        F.col("id").alias("anchor_id"),
        positive["positive"].alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
