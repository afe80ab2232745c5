"""Passages that repeat across documents, exactly or nearly, wherever they stand.

Compared are whole paragraphs and, since a passage may stand inside a longer
paragraph or run over wrapped lines, pieces of the running text. Pieces start at
words that the text itself selects: in every stretch of :data:`PIECE` runs of
words, the one with the least hash. Copies of a passage therefore cut out the
same pieces whatever surrounds them, and a copied run of twice :data:`PIECE`
words always holds a whole piece.

Equal pieces are copies as they are. Paragraphs may also have been edited: their
MinHash signatures are cut into as many bands as the wanted recall needs, those
that share a band are compared by their exact Jaccard similarity, and those that
reach the limit are linked. The connected components of the links are the
repeated passages: one occurrence of each is kept, the others may be removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir, new_run_dir
from carecohort.llm.columns import broadcast_if_small
from carecohort.llm.components import connected_components

SHINGLE_WORDS = 5
#: Words of a piece of running text, and runs of words that one piece is selected from.
PIECE = 25
#: Shorter paragraphs repeat by chance or are headings and stock phrases.
MIN_WORDS = 20
ROWS_PER_BAND = 2
RECALL = 0.99
#: Texts sharing one band that a task compares at once.
BLOCK = 512

MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))
#: A random number per byte, the same for both cases of a letter.
BYTES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]

UNITS = "doc_id long, row long, start int, end int, word int, n_words int, node long, bands array<long>"


def bands_for(similarity: float, recall: float = RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Bands needed so that a pair of this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, MIX)]))


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte, hash) of every word of a UTF-8 text; words end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    first, end = edge[::2], edge[1::2]
    if not len(first):
        return first, end, np.empty(0, np.uint64)
    begin = np.zeros(len(data), np.int64)
    begin[first] = first
    place, longest = np.arange(len(data)) - np.maximum.accumulate(begin), int((end - first).max())
    part = np.where(SPACE[data], np.uint64(0), BYTES[data] * _powers(longest)[np.minimum(place, longest)])
    total = np.add.reduceat(part, first)
    return first, end, (total ^ total >> np.uint64(31)) * MIX


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run."""
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        total = (total ^ words[k : k + runs]) * MIX
        total ^= total >> np.uint64(29)
    return total


def selected(runs: np.ndarray, size: int = PIECE) -> np.ndarray:
    """Places that hold the least of some ``size`` neighbours; of runs that repeat at close range one per ``size``."""
    if len(runs) < size:
        return np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(runs, size).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    again = np.concatenate([[False], (runs[at[1:]] == runs[at[:-1]]) & (np.diff(at) < size)])
    begin = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
    step = (at - at[begin]) // size
    return at[~again | np.concatenate([[True], step[1:] != step[:-1]])]


def units_of(text: bytes, words: tuple, runs: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(first word, end word) of every paragraph of at least ``min_words`` words, then of every selected piece; the number of paragraphs."""
    first = words[0]
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
    edges = np.unique(np.concatenate([[0], np.searchsorted(first, breaks), [len(first)]]))
    long = np.diff(edges) >= max(min_words, SHINGLE_WORDS)
    pieces = selected(runs)
    pieces = pieces[pieces + PIECE <= len(first)]
    lo, hi = edges[:-1][long], edges[1:][long]
    pieces = pieces[~np.isin(pieces, lo[hi - lo == PIECE])]  # a paragraph may be a piece too
    return np.concatenate([lo, pieces]), np.concatenate([hi, pieces + PIECE]), len(lo)


def digests(words: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """One number per sequence of words, from running sums: equal sequences have equal ones."""
    powers = _powers(len(words))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), UNMIX)]))
    total = (sums[hi] - sums[lo]) * back[lo] + (hi - lo).astype(np.uint64)
    return ((total ^ total >> np.uint64(32)) * MIX).view(np.int64)


def _signatures(similarity: float, min_words: int):
    bands = bands_for(similarity)
    rng = np.random.default_rng(5)
    factor = rng.integers(0, 2**63, (bands * ROWS_PER_BAND, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    most = np.full((len(factor), 1), np.iinfo(np.uint64).max)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, row, text in zip(*(batch.column(k) for k in range(3))):
                text = text.as_py() or b""
                words = words_of(text)
                runs = shingles(words[2])
                lo, hi, paragraphs = units_of(text, words, runs, min_words)
                if not len(lo):
                    continue
                cuts = np.stack([lo, hi - SHINGLE_WORDS + 1], 1)[:paragraphs].reshape(-1)
                least = np.minimum.reduceat(np.concatenate([runs * factor, most], 1), cuts, axis=1)[:, ::2] if paragraphs else most[:, :0]
                key = np.repeat(np.arange(bands, dtype=np.uint64)[:, None] * MIX, paragraphs, 1)
                for k in range(ROWS_PER_BAND):
                    key = (key ^ least[k::ROWS_PER_BAND] >> np.uint64(7)) * MIX
                before = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])  # code points
                same = lambda value: np.full(len(lo), value if value is not None else 0)
                numbers = [before[words[0][lo]], before[words[1][hi - 1]], lo, hi - lo, digests(words[2], lo, hi)]
                banded = np.where(np.arange(len(lo)) < paragraphs, bands, 0)
                found.append((same(row.as_py()), doc.as_py(), *numbers, banded, key.T.reshape(-1).view(np.int64)))
            if not found:
                continue
            row, doc, *numbers, keys = zip(*found)
            docs = pa.array([d for d, r in zip(doc, row) for _ in r], pa.int64())
            start, end, word, size, node, banded = (np.concatenate(c) for c in numbers)
            ends = pa.array(np.concatenate([[0], np.cumsum(banded)]), pa.int32())
            listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys)))
            small = (pa.array(c, pa.int32()) for c in (start, end, word, size))
            columns = [docs, pa.array(np.concatenate(row)), *small, pa.array(node), listed]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "end", "word", "n_words", "node", "bands"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of the texts that stand at the given places of a document."""
    for batch in batches:
        for text, places in zip(batch.column("text"), batch.column("places")):
            places = places.values
            lo, size, node = (places.field(n).to_numpy() for n in ("word", "n_words", "node"))
            words = words_of(text.as_py() or b"")[2]
            fits = lo + size <= len(words)  # rows that share an id may hold other texts
            lo, size, node = lo[fits].astype(np.int64), size[fits], node[fits]
            true = digests(words, lo, lo + size) == node
            sets = [np.unique(shingles(words[a : a + n])).view(np.int64) for a, n in zip(lo[true], size[true])]
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            listed = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets or [np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([pa.array(node[true]), listed], ["node", "shingles"])


def links_within(nodes: list[int], sets: list[set], sides: list[int], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all texts of at least the given Jaccard similarity; texts of one side (1 or 2) are not compared."""
    root = list(range(len(nodes)))

    def top(n: int) -> int:
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    # by size, so that a text meets only those that are not too long for the similarity
    order = sorted(range(len(nodes)), key=lambda n: (len(sets[n]), nodes[n]))
    first = 0
    for i, b in enumerate(order):
        while len(sets[order[first]]) < similarity * len(sets[b]):
            first += 1
        for a in order[first:i]:
            if (sides[a] and sides[a] == sides[b]) or top(a) == top(b):
                continue
            common = len(sets[a] & sets[b])
            if common >= similarity * (len(sets[a]) + len(sets[b]) - common):
                root[top(b)] = top(a)
                yield nodes[a], nodes[b]


def _verify(similarity: float):
    """Links between the texts of every cell; rows come sorted by cell, and a cell may run over several batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, found = None, {}, []

        def compare() -> None:
            if len(held) > 1:
                nodes, rest = list(held), list(held.values())
                found.extend(links_within(nodes, [s for s, _ in rest], [k for _, k in rest], similarity))

        def batch_of_links() -> pa.RecordBatch:
            ends = [pa.array([link[k] for link in found], pa.int64()) for k in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("band", "p", "q", "side", "node", "shingles")))
            for *key, side, node, listed in rows:
                if key != cell:
                    compare()
                    cell, held = key, {}
                held[node] = (set(listed), side)
            yield batch_of_links()
        compare()
        yield batch_of_links()

    return run


def _links(found: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between different paragraphs of at least the given exact similarity that share a band."""
    keyed = found.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead <> last")
    shared = broadcast_if_small(shared.select("band").checkpoint())
    members = keyed.join(shared, "band").distinct().checkpoint()

    # one occurrence of every candidate gives its text
    candidates = broadcast_if_small(members.select("node").distinct().checkpoint())
    places = found.join(candidates, "node").groupBy("node").agg(F.min(F.struct("doc_id", "word", "n_words")).alias("at")).checkpoint()
    per_doc = places.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.word", "at.n_words", "node")).alias("places"))
    per_doc = F.broadcast(per_doc) if places.limit(1_000_001).count() <= 1_000_000 else per_doc
    texts = docs.join(per_doc, docs["id"].eqNullSafe(per_doc["doc_id"])).select("text", "places")
    sets = texts.mapInArrow(_shingle_sets, "node long, shingles array<long>").dropDuplicates(["node"])

    sizes = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least(own, other).alias("p"),
            F.greatest(own, other).alias("q"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    dealt = members.join(sizes, "band").select("band", "node", F.explode(cells).alias("cell")).select("band", "node", "cell.*")
    dealt = dealt.join(sets, "node").repartition("band", "p", "q").sortWithinPartitions("band", "p", "q")
    return dealt.mapInArrow(_verify(similarity), "a long, b long")


def _merged(found: DataFrame) -> DataFrame:
    """Overlapping places of one document as one, those to keep apart from the others."""
    doc = Window.partitionBy("doc_id", "row", "kept").orderBy("word", "n_words")
    before = F.max(F.col("word") + F.col("n_words")).over(doc.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("_new", F.coalesce((F.col("word") > before).cast("int"), F.lit(1)))
    spans = apart.withColumn("_span", F.sum("_new").over(doc)).groupBy("doc_id", "row", "kept", "_span")
    last = F.max(F.col("word") + F.col("n_words"))
    return spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (last - F.min("word")).alias("n_words"),
        F.min("passage_id").alias("passage_id"),
    ).select("doc_id", "start", "end", "n_words", "passage_id", "kept")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, min_words: int = MIN_WORDS
) -> DataFrame:
    """(doc_id, start, end, n_words, passage_id, kept) of every stretch of text that occurs more than once.

    ``start`` and ``end`` are code points, end exclusive. The first occurrence
    of a passage by document and place is ``kept``, the others may be removed.
    Found are paragraphs (lines) of at least ``min_words`` words, and runs of 50
    words or more anywhere, whose first and last 24 words may be left out.
    ``passage_id`` is shared by copies whose stretches hold the same text. Case
    of ASCII letters and white space do not matter.

    NULL, empty and short texts give no rows. Of repeated rows all but one are
    copies. Documents without an id come first. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    numbered = slim.select("id", F.monotonically_increasing_id().alias("row"), "text")
    written = new_run_dir(spark, "repeated_passages")
    numbered.mapInArrow(_signatures(similarity, min_words), UNITS).write.parquet(written)
    found = spark.read.schema(UNITS).parquet(written)

    groups = connected_components(_links(found, slim, similarity), "a", "b")
    groups = groups.union(groups.select("component", "component").distinct())
    repeated = found.groupBy("node").count().where("count > 1").select("node")
    texts = repeated.join(groups, "node", "full").select("node", F.coalesce("component", "node").alias("passage_id"))
    places = found.drop("bands").join(broadcast_if_small(texts.checkpoint()), "node").checkpoint()

    # paragraphs and pieces of one document may overlap and be alike; a passage repeats if it has two places apart from each other
    end = F.col("word") + F.col("n_words")
    kept = places.groupBy("passage_id").agg(
        F.min(F.struct("doc_id", "row", "word", (-end).alias("end"))).alias("keep"),
        F.min("row").alias("low_row"), F.max("row").alias("high_row"), F.min(end).alias("first_end"), F.max("word").alias("last_word"),
    ).where("low_row < high_row or last_word >= first_end")
    kept = kept.select("passage_id", F.col("keep.row").alias("keep_row"), (-F.col("keep.end")).alias("keep_end"))
    marked = places.join(broadcast_if_small(kept.checkpoint()), "passage_id")
    return _merged(marked.withColumn("kept", (F.col("row") == F.col("keep_row")) & (F.col("word") < F.col("keep_end"))))
