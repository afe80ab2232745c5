"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths (at most one count per length) decides the
packing. It is a covering linear program over configurations, the multisets of
lengths that fit one sequence. Multiplicative weights solve it: each round a
knapsack dynamic program finds the configuration worth most under the current
weights, and the lengths it covers lose weight; a length whose pieces are all covered
drops out. The solution is rounded down to whole sequences. It ends when the lengths
still open no longer fill a sequence, and best fit places what is left then. The plan
says how many sequences have each configuration; pieces then find their places by their
rank among those of the same length, so the rows never leave the cluster.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.tokens import TextTokenizer

#: How strongly a length loses weight by the time all its pieces are covered.
RATE = 1.0
#: Lengths that one knapsack chooses from; the next round takes others, so all lengths have their turn.
PRICED_LENGTHS = 256
#: The program ends when the best configuration leaves more than this share of a sequence empty.
GAP = 0.01
#: Rows of equal length that one task ranks.
RANKED_TOGETHER = 2000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Token pieces of every document, each at most ``capacity`` long.

    A document is its token ids and a closing id 0. Only longer ones are cut,
    from the end, so the first piece takes the remainder.
    """
    source = Path(tokenizer_json).read_text("utf-8")
    # a worker keeps what it puts into a broadcast value, so the vocabulary is loaded once and not for every task
    shared = docs.sparkSession.sparkContext.broadcast({"source": source})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = TextTokenizer(shared.value["source"])
        encode = shared.value["tokenizer"].encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(0)).astype("<u4")
                n = len(ids)
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, lo, hi - lo, zlib.crc32(ids[lo:hi])))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def best_configuration(worth: dict[int, float], pieces: dict[int, int], capacity: int) -> dict[int, int]:
    """Knapsack pricing: the lengths of most total worth that fit ``capacity`` tokens, each at most ``pieces`` times."""
    best, bundles = np.zeros(capacity + 1), []
    for n in sorted(pieces, reverse=True):
        left, bundle = min(pieces[n], capacity // n), 1
        while left > 0:  # bundles of 1, 2, 4, ... and the rest make up every number of pieces
            k = min(bundle, left)
            with_bundle = best[: -n * k] + worth[n] * k
            better = with_bundle > best[n * k :]
            best[n * k :][better] = with_bundle[better]
            bundles.append((n, k, better))
            left, bundle = left - k, bundle * 2
    found: dict[int, int] = {}
    room = capacity
    for n, k, better in reversed(bundles):
        if room >= n * k and better[room - n * k]:
            found[n] = found.get(n, 0) + k
            room -= n * k
    return found


def fractional_configurations(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often each is used, solving the covering program approximately."""
    cover = dict.fromkeys(sorted(counts), 0.0)
    used: list[tuple[dict[int, int], float]] = []
    while open_ := [n for n in cover if counts[n] - cover[n] >= 1]:
        stride = -(-len(open_) // PRICED_LENGTHS)
        priced = open_[len(used) % stride :: stride]
        # a length's worth per token falls as more of its pieces are covered
        worth = {n: n * math.exp(-RATE * cover[n] / counts[n]) for n in priced}
        found = best_configuration(worth, {n: int(counts[n] - cover[n]) for n in priced}, capacity)
        if sum(n * k for n, k in found.items()) < (1 - GAP) * capacity:
            break
        times = min((counts[n] - cover[n]) / k for n, k in found.items())
        for n, k in found.items():
            cover[n] += k * times
        used.append((found, times))
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(number of sequences, [(length, pieces of it in each)]) that hold exactly ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c and n < capacity}
    plan = [(counts[capacity], [(capacity, 1)])] if counts.get(capacity) else []
    if not left:
        return plan
    for found, times in fractional_configurations(left, capacity):
        whole = min(int(times), *(left[n] // k for n, k in found.items()))
        if whole:
            plan.append((whole, list(found.items())))
            for n, k in found.items():
                left[n] -= whole * k
    left = {n: c for n, c in left.items() if c}
    return plan + best_fit(left, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, on groups of equal sequences."""
    open_: list[tuple[int, int, int, tuple]] = []  # (room, serial, sequences, content), by room
    serial = 0
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            at = bisect_left(open_, (n,))
            room, _, sequences, content = open_.pop(at) if at < len(open_) else (capacity, 0, todo, ())
            each = min(room // n, max(1, todo // sequences))
            taken = min(sequences, todo // each)
            serial += 2
            insort(open_, (room - n * each, serial, taken, (*content, (n, each))))
            if content and taken < sequences:
                insort(open_, (room, serial + 1, sequences - taken, content))
            todo -= taken * each
    return [(sequences, list(content)) for _, _, sequences, content in open_]


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, ranked, first_sequence = [], dict.fromkeys(counts, 0), 0
    for sequences, content in plan_sequences(counts, capacity):
        offset = 0
        for n, each in content:
            rows.append((n, ranked[n], first_sequence, each, offset))
            ranked[n] += sequences * each
            offset += n * each
        first_sequence += sequences
    places = spark.sparkContext.broadcast(np.array(sorted(rows), np.int64).reshape(-1, 5))

    salts = max(counts.values(), default=0) // RANKED_TOGETHER + 1
    order = ["doc_id", "piece", "start", "ids_crc32"]
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*order)) - 1
    ranks = salted.withColumn("own", own).join(starts, ["length", "salt"])
    ranks = ranks.select(*pieces.columns, (F.col("before") + F.col("own")).alias("rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        # lengths and ranks in one sorted key
        key = table[:, 0].astype(np.float64) * 2.0**40 + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, length * 2.0**40 + rank, side="right") - 1
            _, first, sequence, each, offset = table[at].T
            found = [sequence + (rank - first) // each, offset + (rank - first) % each * length]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names[:-1]), *map(pa.array, found)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return ranks.mapInArrow(run, f"{PIECES}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers. Sequences have no gaps. A NULL or empty text is one piece
    holding the closing id; repeated rows are packed each; an empty table gives
    no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return place(token_pieces(docs, tokenizer_json, id_col, text_col, capacity).checkpoint(), capacity)
