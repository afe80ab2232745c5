"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to repeat and leave out
documents that meet the targets, the one that departs least from the documents'
base rates (least relative entropy, every word counting alike) multiplies the
base rates of a source by one factor, ``exp(tilt)``. The tilts solve a convex
dual problem, one unknown per source, by Newton's method: each iteration sums the
words that the current rates take, and their slope, per source in Spark. The
steps aim at the logarithm of the words taken, which is a straight line until
rates reach their cap, so few are needed.

Rates become whole copies so that a source's words stay on target: documents are
taken from long to short, and what rounding one adds or misses is made up by the
next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.columns import broadcast_if_small
from carecohort.operators.numbering import number_rows

#: Relative distance to the target at which the solution ends, and the most iterations towards it.
TOLERANCE, ITERATIONS = 1e-9, 100
#: Documents of one source whose copies are rounded together.
PORTION = 5_000


def word_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words of UTF-8 texts; they end at ASCII white space only, as ``bytes.split`` has it."""
    for batch in texts:
        yield pa.array([len(text.as_py().split()) if text.is_valid else 0 for text in batch], pa.int64())


def fill_to_caps(sources: DataFrame, cap: float) -> DataFrame:
    """``sources`` (weight, source_size) with each one's ``target``.

    All words are shared by weight; a target ends at ``cap`` times the source's
    size, and what lies above is shared again by weight until none is above.
    """
    most, share, full = F.col("source_size") * cap, 0.0, -1
    while True:
        capped = F.col("weight") * share >= most
        now = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, F.col("source_size"))).alias("capped"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count(F.when(capped, 1)).alias("full"),
        ).first()
        if now["full"] == full or not now["open"]:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * share))
        share, full = (now["all"] - cap * (now["capped"] or 0)) / now["open"], now["full"]


def solve_tilts(terms: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """(group, tilt): per source the factor's logarithm at which its rates take the target number of words.

    ``terms`` (group, base, size) holds the words of every base rate. A Newton
    step that leaves the interval known to hold the solution is replaced by the
    interval's middle.
    """
    state = sources.where("target > 0").select(
        "group", "target", F.lit(0.0).alias("tilt"), F.lit(-700.0).alias("low"), F.lit(700.0).alias("high")
    )
    rate, excess = F.col("base") * F.exp("tilt"), F.ln("taken") - F.ln("target")
    newton = F.col("tilt") - excess * F.col("taken") / F.when(F.col("slope") > 0, F.col("slope"))
    inside = (newton > F.col("low")) & (newton < F.col("high"))
    for _ in range(ITERATIONS):
        sums = terms.join(broadcast_if_small(state), "group").groupBy("group").agg(
            *(F.first(c).alias(c) for c in ("target", "tilt", "low", "high")),
            F.sum(F.col("size") * F.least(rate, F.lit(cap))).alias("taken"),
            F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0)).alias("slope"),
        )
        short = F.col("taken") < F.col("target")
        bounds = sums.withColumns({
            "low": F.when(short, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(short, F.col("high")).otherwise(F.col("tilt")),
            "reached": F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target"),
        })
        step = F.when(F.col("reached"), F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = bounds.select("group", "target", step.alias("tilt"), "low", "high", "reached").checkpoint()
        if not state.where("not reached").limit(1).count():
            break
    return state.select("group", "tilt")


def _copies(cap: int):
    """Whole copies of the documents of one portion, the long ones first."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending")])
        sizes, rates = table["size"].to_pylist(), table["rate"].to_pylist()
        copies, owed = [], 0.0
        for size, rate in zip(sizes, rates):
            owed += rate * size
            copies.append(min(max(round(owed / size), 0), cap) if size else 0)
            owed -= copies[-1] * size
        return table.append_column("copies", pa.array(copies, pa.int64()))

    return run


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    cap: int = 3,
    base: Column | None = None,
) -> DataFrame:
    """(id, source, size, source_size, target, rate, copies, taken) of every document.

    ``size`` counts the words of the text, none for NULL. Sources in the order of
    their names, NULL last, get the ``weights`` in turn, repeating, and share the
    number of all words by weight; no target exceeds ``cap`` times its source.
    ``rate`` is the share of a document in the solution, ``copies`` the whole
    number of times that the mix holds it, at most ``cap``, and ``taken`` the
    words of all copies. ``base`` gives documents other rates to depart from,
    such as a quality score; it must not be negative, and a source whose rates
    are all 0 takes nothing.

    Documents without words are not taken. Repeated rows count each. An empty
    table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.arrow_udf(word_counts, "long")(F.col(text_col).cast("binary")).alias("size"),
        (F.lit(1.0) if base is None else F.coalesce(base.cast("double"), F.lit(0.0))).alias("base"),
    ).checkpoint()
    words = slim.groupBy("source", "base").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).checkpoint()
    sources = words.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("documents").alias("documents"))
    sources = number_rows(sources, "group", F.col("source").asc_nulls_last(), start=0)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("group") % len(weights) + 1).cast("int"))
    sources = fill_to_caps(sources.withColumn("weight", weight).checkpoint(), cap).checkpoint()

    named = F.broadcast if sources.count() <= 1_000_000 else (lambda t: t)
    terms = words.join(named(sources.select(F.col("source").alias("name"), "group")), F.col("source").eqNullSafe(F.col("name")))
    tilts = solve_tilts(terms.select("group", "base", "size").checkpoint(), sources, cap)
    solved = sources.join(tilts, "group", "left").withColumnRenamed("source", "name")
    rated = slim.join(named(solved), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "rate", F.coalesce(F.least(F.col("base") * F.exp("tilt"), F.lit(float(cap))), F.lit(0.0))
    )
    portion = F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("documents") / PORTION)).alias("portion")
    columns = "id long, source string, size long, source_size long, target double, rate double, group long, portion long"
    kept = rated.select("id", "source", "size", "source_size", "target", "rate", "group", portion)
    mixed = kept.groupBy("group", "portion").applyInArrow(_copies(cap), f"{columns}, copies long")
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).drop("group", "portion")
