"""How much a text resembles a target collection: the difference of two language models' losses.

Two models share the tokenizer's vocabulary: one is estimated from the target
documents, one from all documents. They predict each token from the one before
it with the same smoothing, and the counts of all documents are scaled to
the size of the target, for else smoothing would favour the larger collection. So
the losses per token can be compared; a text that the target model predicts better
than the background model resembles the target.

Counts come from every document and stay in tables that grow with them. Documents
are dealt into portions of bounded size. Each portion adds its own n-grams up, the
sums over all portions come back to the portions that hold the n-gram, and there
its documents are scored. So an n-gram has one row per portion, however common it is.
A document's own counts are left out of both models while it is scored, for else
the documents of the target would seem closer to it than others like them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.config import ensure_checkpoint_dir
from carecohort.llm.tokens import TextTokenizer

#: Observations that a token's share of all tokens is worth when its share after the token before it is smoothed.
PRIOR = 8.0
#: Target ids broadcast at most; more of them are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Bytes of text in a portion.
PORTION = 4 << 20
#: Stands before the first token of every text.
START = (1 << 28) - 1

COUNTS = "portion long, code long, target long, background long"


def ngram_codes(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of what is counted at every token of texts that follow each other: the pair with the token before it, that
    token as a context, the token itself, and any token."""
    before = np.append(START, tokens[:-1])[: len(tokens)]
    starts = np.cumsum(lengths) - lengths
    before[starts[lengths > 0]] = START
    for kind, codes in enumerate((before << 28 | tokens, before, tokens, np.zeros_like(tokens))):
        yield codes | kind << 58


def tally(codes: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different codes, and how often each occurs in target texts and in all texts."""
    marked = np.sort(codes << 1 | target)
    first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
    of_target = np.diff(np.append(0, np.cumsum(marked & 1))[np.append(first, len(marked))])
    return marked[first] >> 1, of_target, np.diff(first, append=len(marked))


def own_counts(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every token, how often its code occurs in its own text. ``codes`` are below 2**32."""
    _, at, times = np.unique(text << 32 | codes, return_inverse=True, return_counts=True)
    return times[at]


def token_losses(counts: Sequence[np.ndarray], vocabulary: int) -> np.ndarray:
    """Loss in bits of every token from its four counts, in the order of :func:`ngram_codes`."""
    pair, context, token, everything = counts
    share = (token + PRIOR / vocabulary) / (everything + PRIOR)
    return -np.log2((pair + PRIOR * share) / (context + PRIOR))


def mark_targets(docs: DataFrame, id_col: str, targets: DataFrame, target_id: str) -> DataFrame:
    """``docs`` with a column ``is_target``: whether the id is among ``targets``."""
    ids = targets.select(F.col(target_id).alias("_target")).where("_target is not null").distinct()
    ids = F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids
    marked = docs.join(ids, docs[id_col] == ids["_target"], "left")
    return marked.withColumn("is_target", F.col("_target").isNotNull()).drop("_target")


def _operators(docs: DataFrame, tokenizer_json: str):
    """What counts a portion's n-grams, and what scores its documents with the sums over all portions."""
    source = Path(tokenizer_json).read_text("utf-8")
    # a worker keeps what it puts into a broadcast value, so the vocabulary is loaded once and not for every task
    shared = docs.sparkSession.sparkContext.broadcast({"source": source})
    id_type = docs.schema["id"].dataType.simpleString()

    def encode(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = TextTokenizer(shared.value["source"])
        found = [shared.value["tokenizer"].encode(t.as_py() or "") for t in table["text"]]
        return np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int64), np.array([len(f) for f in found], np.int64)

    def count(table: pa.Table) -> pa.Table:
        tokens, lengths = encode(table)
        target = np.repeat(table["is_target"].to_numpy(), lengths)
        code, of_target, of_all = map(np.concatenate, zip(*(tally(codes, target) for codes in ngram_codes(tokens, lengths))))
        portion = np.full(len(code), table["portion"][0].as_py())
        return pa.table({"portion": portion, "code": code, "target": of_target, "background": of_all})

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        tokens, lengths = encode(table)
        order = np.argsort(sums["code"].to_numpy())
        known = sums["code"].to_numpy()[order]
        places = [np.searchsorted(known, codes) for codes in ngram_codes(tokens, lengths)]
        text, means = np.repeat(np.arange(len(lengths)), lengths), []
        own = [own_counts(at, text) for at in places]
        of_target = table["is_target"].to_numpy()[text]
        target = [sums["target"].to_numpy()[order][at] - n * of_target for at, n in zip(places, own)]
        background = [sums["background"].to_numpy()[order][at] - n for at, n in zip(places, own)]
        scale = target[3] / np.maximum(background[3], 1)
        for counts in (target, [n * scale for n in background]):
            total = np.bincount(text, token_losses(counts, shared.value["tokenizer"].size), len(lengths))
            means.append(pa.array(total / np.maximum(lengths, 1), mask=lengths == 0))
        return pa.table({"id": table["id"], "n_tokens": lengths, "target_loss": means[0], "background_loss": means[1]})

    return count, score, f"id {id_type}, n_tokens long, target_loss double, background_loss double"


def score_documents(
    docs: DataFrame,
    targets: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_id: str = "doc_id",
) -> DataFrame:
    """(id, n_tokens, target_loss, background_loss, score) of every row of ``docs``.

    Losses are bits per token; ``score`` is the background loss less the target
    loss, so higher means closer to the documents named in ``targets``. A NULL or
    empty text has no tokens, NULL losses and score 0. Without target documents
    all scores are 0, and so is that of a target document without others. Repeated
    rows are scored each, and each counts for the others; an empty table gives no
    rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portion = F.pmod(F.xxhash64("id", "text"), F.lit(size // PORTION + 1))
    dealt = mark_targets(slim, "id", targets, target_id).withColumn("portion", portion)
    count, score, scored = _operators(slim, tokenizer_json)
    # written out, since they are read twice: to be added up, and to say which portions need a sum
    counts = dealt.groupBy("portion").applyInArrow(count, COUNTS).checkpoint()
    totals = counts.groupBy("code").agg(*(F.sum(model).alias(model) for model in ("target", "background")))
    sums = counts.select("portion", "code").join(totals, "code").select("portion", "code", "target", "background")
    found = dealt.groupBy("portion").cogroup(sums.groupBy("portion")).applyInArrow(score, scored)
    return found.withColumn("score", F.coalesce(F.col("background_loss") - F.col("target_loss"), F.lit(0.0)))
