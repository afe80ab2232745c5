"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has a bit set where over half of its word-shingle hashes
have it. Documents link when their fingerprints differ in at most ``radius``
bits. Fingerprints within that radius agree on at least two of ``radius + 2``
bands of bits, so every link meets in a bucket of one pair of bands. Buckets are
compared bit-sliced: 64 fingerprints share a machine word per bit plane, a word
operation advances 64 distances at once in carry-save counters, and a block is
abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.components import connected_components, local_roots

HASH_SEED = 42
BITS = 64
#: Fingerprints of a bucket that one task compares at once; larger buckets are split into pairs of blocks.
BLOCK = 8192
#: (fingerprint, word of 64 others) comparisons held in memory at once.
CHUNK = 1 << 18
#: Bit planes added between two looks at which blocks to abandon.
PLANES_PER_LOOK = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, keep: list[Column] = ()) -> DataFrame:
    """(id, fingerprint as a signed long, then ``keep``) of every row; a NULL text counts as empty."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *keep)
    names = [c for c in slim.columns if c != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.array(prints, "<u8").view("<i8"))],
                [*names, "fingerprint"],
            )

    return slim.mapInArrow(run, f"{schema}, fingerprint long")


def _within_radius(sure: np.ndarray, words: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each (fingerprint, word) pair, a bit for each of the word's 64 fingerprints within the radius.

    ``planes[bit, word]`` holds that bit of 64 fingerprints. The counters are
    bit-sliced too: ``count[k]`` is bit k of all 64 distances.
    """
    near = np.zeros(len(sure), np.uint64)
    alive = np.arange(len(sure))
    size = radius.bit_length() + 1
    # start so that the top counter bit comes on exactly when a distance passes the radius
    start = (1 << (size - 1)) - radius - 1
    ones = ~np.uint64(0)
    count = [np.full(len(sure), ones if start >> k & 1 else 0, np.uint64) for k in range(size - 1)]
    over = np.zeros(len(sure), np.uint64)
    for first in range(0, BITS, PLANES_PER_LOOK):
        for bit in range(first, first + PLANES_PER_LOOK):
            carry = planes[bit, words] ^ (np.uint64(0) - (sure >> np.uint64(bit) & np.uint64(1)))
            for k in range(size - 1):
                carry, count[k] = carry & count[k], carry ^ count[k]
            over |= carry
        open_ = over != ones
        if not open_.all():
            alive, sure, words, over = alive[open_], sure[open_], words[open_], over[open_]
            count = [c[open_] for c in count]
    near[alive] = ~over
    return near


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` entries: (i, 0), (i, 1), ..."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def near_pairs(
    left: np.ndarray, left_bucket: np.ndarray, right: np.ndarray, right_bucket: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of one bucket, left[i] and right[j], within the radius, in bounded portions.

    Both sides are sorted by bucket. Every bucket's right side starts a new machine word.
    """
    buckets, first, size = np.unique(right_bucket, return_index=True, return_counts=True)
    words = -(-size // BITS)
    start = np.cumsum(words) - words
    _, rank = _spread(size)
    lane = np.repeat(start * BITS, size) + rank
    member = np.full(int(words.sum()) * BITS, -1)
    member[lane] = np.arange(len(right))
    bits = np.unpackbits(right[member].view(np.uint8), bitorder="little").reshape(-1, BITS)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")

    at = np.searchsorted(buckets, left_bucket)
    met = buckets[at.clip(max=len(buckets) - 1)] == left_bucket
    todo = np.cumsum(np.where(met, words[at.clip(max=len(buckets) - 1)], 0))
    low = 0
    while low < len(left):
        high = max(low + 1, int(np.searchsorted(todo, (todo[low - 1] if low else 0) + CHUNK)))
        part = np.flatnonzero(met[low:high]) + low
        owner, step = _spread(words[at[part]])
        i, word = part[owner], start[at[part]][owner] + step
        near = _within_radius(left[i], word, planes, radius)
        hit = np.flatnonzero(near)
        row, bit = np.nonzero(np.unpackbits(near[hit].view(np.uint8), bitorder="little").reshape(-1, BITS))
        j = member[word[hit[row]] * BITS + bit]
        yield i[hit[row]][j >= 0], j[j >= 0]
        low = high


def _compare_buckets(radius: int):
    """Links inside the buckets of a partition sorted by bucket, as (node, root) of their connected components."""

    def links(bucket: np.ndarray, side: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        ends = [np.empty((2, 0), np.int64)]
        if len(left) and len(right):
            for i, j in near_pairs(value[left], bucket[left], value[right], bucket[right], radius):
                # roots keep all that components need, so every portion shrinks before the next is compared
                ends.append(np.stack(local_roots(node[left[i]], node[right[j]])))
        one, root = local_roots(*np.concatenate(ends, 1))
        return pa.RecordBatch.from_arrays([pa.array(one[one != root]), pa.array(root[one != root])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            bucket = table["bucket"].to_numpy()
            if not len(bucket):
                continue
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            rest = table.slice(cut)
            if cut:
                yield links(*_columns(table.slice(0, cut)))
        if rest is not None:
            yield links(*_columns(rest))

    return run


def _columns(t: pa.Table) -> tuple[np.ndarray, ...]:
    return (t["bucket"].to_numpy(), t["side"].to_numpy(), t["value"].to_numpy().view(np.uint64), t["node"].to_numpy())


def _buckets(prints: DataFrame, radius: int) -> DataFrame:
    """(bucket, side, value, node): each fingerprint once for every two bands of its bits.

    ``bucket`` hashes the two bands' positions and values. A bucket beyond
    :data:`BLOCK` fingerprints is split into blocks and becomes one bucket for
    each pair of blocks, in which side 1 meets side 2 (side 0 meets itself).
    """
    bands = radius + 2
    cuts = [BITS * i // bands for i in range(bands + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = [
        F.xxhash64(F.lit(n), F.col("value").bitwiseAND(F.lit(signed(masks[i] | masks[j]))))
        for n, (i, j) in enumerate(combinations(range(bands), 2))
    ]
    rows = prints.select("value", "node", F.explode(F.array(*keys)).alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("bucket"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
    return rows.select("value", "node", F.explode(pairs).alias("p")).select("p.bucket", "p.side", "value", "node")


def group_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Adds ``component_id`` to (id, fingerprint, ...): the smallest id reachable over links, itself included.

    A row with a NULL id takes the component of its fingerprint, which is NULL
    if no row with an id is reachable.
    """
    nodes = prints.where("id is not null").groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("node"))
    buckets = _buckets(nodes, radius)
    found = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compare_buckets(radius), "a long, b long"
    )
    groups = connected_components(found, "a", "b")
    labels = nodes.join(groups, "node", "left").select("value", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, prints["fingerprint"] == labels["value"], "left").drop("value")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Texts are lower-cased in A-Z and split at ASCII white space; a text of fewer
    words than a shingle is one shingle. NULL and empty texts and texts without
    words have fingerprint zero, which links like any other. Repeated rows give
    repeated results; an empty table gives none; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return group_fingerprints(fingerprints(docs, id_col, text_col, shingle_words).checkpoint(), radius)


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """The rows of ``docs``, with one document left of each near-duplicate group: that with the smallest id.

    Rows that repeat an id and its text count once; rows without an id stay only if their group has no id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest = F.xxhash64(F.col(text_col))
    prints = fingerprints(docs, id_col, text_col, shingle_words, [digest.alias("digest")]).checkpoint()
    groups = group_fingerprints(prints, radius)
    rows = groups.groupBy("id", "digest", "component_id").agg(F.count("*").alias("n"))
    dropped = rows.where("component_id is not null and not (id <=> component_id)")
    gone = dropped.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    same = docs[id_col].eqNullSafe(gone["_id"]) & (digest == gone["_digest"])
    left = docs.join(gone, same, "left_anti")
    again = rows.where("n > 1").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    same = left[id_col].eqNullSafe(again["_id"]) & (digest == again["_digest"])
    once = left.join(again, same, "left_semi").dropDuplicates([id_col, text_col])
    return left.join(again, same, "left_anti").unionByName(once)
