"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals unit vectors into inverted lists; what is left of a
vector after its list's centre is stored as one code byte per subspace. A query
vector visits every list whose members may lie within the radius, estimates its
distance to all members from tables of subspace distances, and compares exact
cosines, in double precision, wherever the estimate and the known error of the
code leave a link possible. All vectors are queries and all are indexed; a pair
is compared once, from the end whose list comes first, and counts at both ends.

Only the quantisers are fitted on a bounded sample. Equal vectors are one entry
with a count, and lists too long for one task are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.components import connected_components, local_roots

#: Vectors that the quantisers are fitted on at most.
SAMPLE = 20_000
ITERATIONS = 8
SUBSPACES = 8
#: Vectors of one list that a task compares with others at once.
BLOCK = 4096
#: Estimated distances held in memory at once.
CHUNK = 1 << 20
#: How far a link may lean towards another list, in standard deviations of the differences between close vectors.
LEAN = 2.5


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def centres_of(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres of the rows of ``x``; as many as there are rows if those are fewer."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(ITERATIONS):
        own = nearest(x, centres)
        count = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = count > 0
        starts = (np.cumsum(count) - count)[filled]
        centres[filled] = np.add.reduceat(x[order], starts) / count[filled, None]
    return centres


@dataclass
class Quantisers:
    lists: np.ndarray  # centres of the inverted lists
    codes: np.ndarray  # (subspace, code, dimensions of the subspace)
    spread: np.ndarray  # covariance of what is left after the centres, with trace 1

    def split(self, x: np.ndarray) -> np.ndarray:
        """Rows cut into subspaces, filled up with zeros."""
        return np.pad(x, ((0, 0), (0, -x.shape[1] % SUBSPACES))).reshape(len(x), SUBSPACES, -1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors without their centres, and the distance that coding them loses."""
        parts = self.split(rest)
        found = np.stack([nearest(parts[:, s], self.codes[s]) for s in range(SUBSPACES)], 1)
        lost = parts - self.codes[np.arange(SUBSPACES), found]
        return found.astype(np.uint8), np.sqrt((lost**2).sum((1, 2)))

    def margins(self, radius: float) -> np.ndarray:
        """(own list, other list): how much farther another centre may be, in squares, for that list to be visited.

        A vector within ``radius`` belongs to another list if it crosses the
        plane between the two centres. How far links lean on that plane depends
        on how much close vectors differ in its direction: by
        ``radius / sqrt(d)`` if they differ in all directions alike, by up to the
        radius if they differ in few. Lists beyond :data:`LEAN` times the larger
        of the even and the measured spread are left out.
        """
        length, cross = (self.lists**2).sum(1), self.lists @ self.spread @ self.lists.T
        apart = np.sqrt(np.maximum(length[:, None] + length - 2 * self.lists @ self.lists.T, 1e-12))
        along = np.diag(cross)[:, None] + np.diag(cross) - 2 * cross
        share = np.maximum(along / apart**2, 1 / self.lists.shape[1])
        return 2 * apart * np.minimum(1.0, LEAN * np.sqrt(share)) * radius

    def probes(self, x: np.ndarray, own: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """(vector, list) flags: the vector's own list and later ones that may hold close vectors.

        Earlier lists are left to their own vectors, so two vectors are compared from one end only.
        """
        gap = (self.lists**2).sum(1) - 2 * x @ self.lists.T
        near = gap - gap[np.arange(len(x)), own][:, None] <= margins[own]
        return near & (np.arange(len(self.lists)) >= own[:, None])


def fit(sample: np.ndarray, rows: int) -> Quantisers:
    """Quantisers from unit vectors; the number of lists follows the square root of the number of rows."""
    rng = np.random.default_rng(3)
    lists = centres_of(sample, int(np.clip(rows**0.5, 1, 2048)), rng)
    rest = sample - lists[nearest(sample, lists)]
    spread = rest.T @ rest
    spread /= max(np.trace(spread), 1e-300)
    shell = Quantisers(lists, np.empty(0), spread)
    parts = shell.split(rest)
    codes = [centres_of(parts[:, s], 256, rng) for s in range(SUBSPACES)]
    return Quantisers(lists, np.stack(codes), spread)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of an array column as rows, filled up with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers would be lost
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _entries(vectors: DataFrame, q: Quantisers, width: int, radius: float) -> DataFrame:
    """A row per vector in its own list (query false) and per list it visits (query true; ``guest`` if not its own)."""
    margins = q.margins(radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                unit = _unit(_matrix(part.column("vector"), width))
                own = nearest(unit, q.lists)
                row, probe = np.nonzero(q.probes(unit, own, margins))
                rows = np.concatenate([np.arange(len(own)), row])
                query = np.arange(len(rows)) >= len(own)
                guest = query & (own[rows] != np.concatenate([own, probe]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, probe])),
                        pa.array(query),
                        pa.array(guest),
                        *(part.column(c).take(pa.array(rows)) for c in ("node", "copies", "vector")),
                    ],
                    ["list", "query", "guest", "node", "copies", "vector"],
                )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"list long, query boolean, guest boolean, node long, copies long, vector {kind}")


def _compare(q: Quantisers, width: int, cosine: float):
    """For the queries and members of one block of a list: (node, links, root) of every vector that has a link there."""
    radius = np.sqrt(2 - 2 * cosine)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda n: table[n].chunk(0) if table.num_rows else table[n].combine_chunks()
        query, guest, node, copies = (column(n).to_numpy(zero_copy_only=False) for n in ("query", "guest", "node", "copies"))
        unit = _unit(_matrix(column("vector"), width))
        asks, member = np.flatnonzero(query), np.flatnonzero(~query)
        if not len(asks) or not len(member):  # one side of a pair of blocks may be empty
            return pa.table({name: np.empty(0, np.int64) for name in ("node", "links", "root")})
        centre = q.lists[table["list"][0].as_py()]
        codes, lost = q.encode(unit[member] - centre)
        ends, counts = [np.empty((2, 0), np.int64)], np.zeros(len(query), np.int64)
        step = max(1, CHUNK // len(member))
        for at in range(0, len(asks), step):
            part = asks[at : at + step]
            rest = q.split(unit[part] - centre)
            table_of = ((rest[:, :, None] - q.codes[None]) ** 2).sum(3)
            estimate = sum(table_of[:, s].take(codes[:, s], axis=1) for s in range(SUBSPACES))
            i, j = np.nonzero(np.sqrt(estimate) <= radius + lost + 1e-6)
            i, j = part[i], member[j]
            exact = np.concatenate([np.einsum("nd,nd->n", unit[a], unit[b]) for a, b in _portions(i, j)] or [np.empty(0)])
            linked = (exact >= cosine) & (node[i] != node[j])
            i, j = i[linked], j[linked]
            counts += np.bincount(i, copies[j], len(query)).astype(np.int64)
            away = guest[i]  # the members of other lists do not ask back
            counts += np.bincount(j[away], copies[i[away]], len(query)).astype(np.int64)
            # one portion's links shrink to stars before the next is compared
            n, r = local_roots(node[i], node[j])
            ends.append(np.stack([n, r]))
        found, root = local_roots(*np.concatenate(ends, 1))
        counted = np.flatnonzero(counts)
        links = np.bincount(np.searchsorted(found, node[counted]), counts[counted], len(found)).astype(np.int64)
        return pa.table({"node": found, "links": links, "root": root})

    return run


def _portions(i: np.ndarray, j: np.ndarray, size: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((i[at : at + size], j[at : at + size]) for at in range(0, len(i), size))


def link_embeddings(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    ``component_id`` is the smallest id reachable over links, itself included,
    and ``kept`` marks the row that stands for its component. Vectors that are
    NULL, empty or zero or hold NULL or non-finite components link with nothing;
    shorter vectors count as filled up with zeros. Rows with a NULL id link with
    nothing either. Repeated rows are equal vectors and link with each other.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, vector).alias("vector"))
    own = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    own = own.checkpoint()
    size = own.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = own.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.combine_chunks() if isinstance(sample, pa.ChunkedArray) else sample
    q = fit(_unit(_matrix(sample, size["width"])), size["n"])
    entries = _entries(own, q, size["width"], float(np.sqrt(2 - 2 * cosine))).checkpoint()
    blocks = lambda asks: F.ceil(F.count(F.when(F.col("query") == asks, 1)) / BLOCK).cast("int")
    lists = entries.groupBy("list").agg(F.greatest(blocks(False), F.lit(1)).alias("members"), F.greatest(blocks(True), F.lit(1)).alias("queries"))
    # a query meets each block of members once and a member each block of queries
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cells = F.when(F.col("query"), F.transform(every("members"), lambda m: F.struct(m.alias("m"), block("queries").alias("q"))))
    cells = cells.otherwise(F.transform(every("queries"), lambda k: F.struct(block("members").alias("m"), k.alias("q"))))
    dealt = entries.join(F.broadcast(lists), "list").withColumn("cell", F.explode(cells))
    found = dealt.groupBy("list", "cell").applyInArrow(
        _compare(q, size["width"], cosine), "node long, links long, root long"
    ).checkpoint()

    groups = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = own.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    labelled = rows.join(labels, F.col("vector") == F.col("_vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return labelled.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
