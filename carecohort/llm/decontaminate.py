"""Benchmark passages in training documents, found with DataFrame functions alone.

A benchmark item is cut into windows of consecutive words (an item shorter than
a window is one window). Their normalised n-grams form a hash set that travels
to every task. A document window is looked up only where it can match: any
window of 10 words holds a run of 5 words that starts at a multiple of 6, so one
lookup per 6 words finds every candidate. Candidates are then compared word for
word. Documents are read once and their text is never shuffled.

The benchmark is a stated query set. Its hash set is limited to
``block_ngrams`` entries; a larger benchmark is searched in blocks of items,
one pass over the documents each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.columns import let

#: What separates words before lower-casing; letters, digits and everything beyond ASCII make words.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
RUN = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: n-grams searched for in one pass over the documents.
BLOCK_NGRAMS = 50_000


def words(text: Column) -> Column:
    """The words of a text, case kept; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS, -1), "")


def _joined(w: Column, at: Column | int, n: int) -> Column:
    """``n`` words from position ``at`` (from 0), lower-cased in A-Z and joined by spaces."""
    return F.translate(F.array_join(F.slice(w, at + 1, n), " "), UPPER, LOWER)


def _key(w: Column, at: Column | int, n: int) -> Column:
    # lower() also maps letters beyond ASCII; equal runs stay equal, and candidates are compared exactly later
    return F.xxhash64(*(F.lower(F.get(w, at + k)) for k in range(n)))


def _places(first: Column | int, last: Column, step: int = 1) -> Column:
    """Positions ``first``, ``first + step``, ... up to ``last``; none if ``last`` is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(window, size, items): every distinct window with its number of words and the ids of the items that have it."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    size = F.least(F.size("w"), F.lit(WINDOW))
    text = lambda i: F.translate(F.array_join(F.slice(F.col("w"), i + 1, size), " "), UPPER, LOWER)
    windows = items.select("item", size.alias("size"), F.explode(F.transform(_places(0, F.size("w") - size), text)).alias("window"))
    return windows.groupBy("window", "size").agg(F.collect_set("item").alias("items"))


def _block_keys(windows: DataFrame) -> dict[int, list[int]]:
    """Hashes to look up, by window size: of every run inside a full window, or of a shorter window as a whole."""
    w = F.split("window", " ")
    runs = F.transform(F.sequence(F.lit(0), F.lit(WINDOW - RUN)), lambda i: _key(w, i, RUN))
    keys = runs
    for size in range(1, WINDOW):
        keys = F.when(F.col("size") == size, F.array(_key(w, F.lit(0), size))).otherwise(keys)
    found: dict[int, list[int]] = {}
    for row in windows.select("size", F.explode(keys).alias("key")).distinct().collect():
        found.setdefault(row["size"], []).append(row["key"])
    return found


def _candidates(w: Column, keys: dict[int, list[int]]) -> Column:
    """Windows of a document (position, size, text) at which a lookup succeeded."""
    parts = []
    for size, known in sorted(keys.items()):
        listed = lambda n: lambda i: _key(w, i, n).isin(known)
        if size == WINDOW:
            step = WINDOW - RUN + 1
            hits = F.filter(_places(0, F.size(w) - RUN, step), listed(RUN))
            # windows that contain the run found at i start at i - step + 1 .. i
            at = F.flatten(F.transform(hits, lambda i: _places(F.greatest(i - step + 1, F.lit(0)), F.least(i, F.size(w) - WINDOW))))
        else:
            at = F.filter(_places(0, F.size(w) - size), listed(size))
        parts.append(F.transform(at, _window_at(w, size)))
    return F.concat(*parts) if parts else F.array().cast("array<struct<at:int,size:int,window:string>>")


def _window_at(w: Column, size: int):
    return lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), _joined(w, i, size).alias("window"))


def _covered(hits: Column) -> Column:
    """Number of words inside any of the hits (at, size)."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(state: Column, h: Column) -> Column:
        end = F.greatest(state["end"], h["at"] + h["size"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], h["at"])).alias("n"))

    return F.aggregate(F.array_sort(hits), begin, step, lambda s: s["n"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """(row, id, n_words, n_hit, items) of every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists the ids of the items with occurring windows, as sorted
    strings. NULL and empty texts have no words; benchmark items without words
    occur nowhere; repeated rows give repeated results, told apart by ``row``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_col, item_text_col).checkpoint()
    blocks = windows.count() * (WINDOW - RUN + 1) // block_ngrams + 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        keys = _block_keys(own)
        scan = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _candidates(w, keys).alias("found"))
        found = rows.select("row", "id", let(words(F.col("text")), scan).alias("scan"))
        found = found.select("row", "id", "scan.n_words", F.explode_outer("scan.found").alias("c"))
        found = found.select("row", "id", "n_words", "c.at", "c.size", "c.window")
        parts.append(found.join(F.broadcast(own), ["window", "size"], "left"))
    hit = F.when(F.col("items").isNotNull(), F.struct("at", "size"))
    return (
        reduce(DataFrame.union, parts)
        .groupBy("row", "id", "n_words")
        .agg(F.collect_set(hit).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("row", "id", "n_words", _covered(F.col("hits")).alias("n_hit"), F.array_sort(F.col("items").cast("array<string>")).alias("items"))
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark window occurs, all columns unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_col, item_text_col).checkpoint()
    blocks = windows.count() * (WINDOW - RUN + 1) // block_ngrams + 1
    clean = docs
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        known = [r["window"] for r in own.select("window").collect()]
        keys = _block_keys(own)
        occurs = lambda w: F.exists(_candidates(w, keys), lambda c: c["window"].isin(known))
        clean = clean.where(~let(words(F.col(text_col)), occurs))
    return clean
