"""Packing, classifiers, page texts and embeddings: round trips, held-out accuracy and brute force."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carecohort.llm import embedding_dedup, html_text, language_id, lm_score, packing, quality
from carecohort.llm.components import local_roots
from carecohort.llm.queries import tokenizer_file
from carecohort.llm.samples import bucket
from carecohort.llm.tokens import TextTokenizer

TEXTS = ["", " ", "a", "a  b", "a   b c", "x\n y", "hi \n\n there", "it's we'll", "foo <|endoftext|> bar", "  lead", "trail  ", "tab\t x", "é à 12 34.5 !!", "a  b"]


def test_token_ids_equal_the_tokenizer():
    plain, own = Tokenizer.from_file(tokenizer_file()), TextTokenizer(open(tokenizer_file(), encoding="utf-8").read())
    for text in TEXTS:
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_holds_all_pieces_in_few_sequences():
    rng = np.random.default_rng(2)
    counts = dict(Counter(np.clip(rng.lognormal(5.5, 1, 20_000), 1, 2048).astype(int).tolist()))
    plan = packing.plan_sequences(counts, 2048)
    held = Counter()
    for sequences, content in plan:
        assert sum(n * k for n, k in content) <= 2048
        held.update({n: 0 for n, _ in content})
        for n, k in content:
            held[n] += sequences * k
    assert held == counts
    assert sum(s for s, _ in plan) <= 1.002 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_packed_pieces_restore_every_document(spark):
    rows = [*enumerate(TEXTS), (3, "again"), (90, None), (91, "word " * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")
    got = packing.pack_documents(docs, tokenizer_file()).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (ends - got.length == got.offset).all() and ends.max() <= 2048
    plain, want = Tokenizer.from_file(tokenizer_file()), Counter()
    for doc, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        want.update((doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    assert packing.pack_documents(docs.where("false"), tokenizer_file()).count() == 0


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    network = language_id.fit(docs.where(bucket("doc_id", 5) != 0), "doc_id", "text", "lang")
    found = docs.where(bucket("doc_id", 5) == 0).select("lang", language_id.language(F.col("text"), network).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string")
    assert {r[0] for r in odd.select(language_id.language(F.col("text"), network)["lang"]).collect()} == {"und"}


def test_held_out_quality(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where(bucket("doc_id", 3) != 1), "doc_id", "text", "quality")
    found = docs.where(bucket("doc_id", 3) == 1).join(labels, "doc_id").select("quality", quality.quality(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["quality"] == 1) for r in found]) > 0.9
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(quality.quality(F.col("text"), model).alias("p")).collect()
    assert odd[0] == odd[1] and 0 <= odd[0]["p"] <= 1
    assert quality.fit(docs, labels.where("false"), "doc_id", "text", "quality") is None


def test_language_model_prefers_the_target(spark):
    rows = [(i, "aba abba baab " * 9) for i in range(9)] + [(i, "xyz zyx yyzx " * 9) for i in range(9, 40)] + [(50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r for r in lm_score.score_documents(docs, docs.where("doc_id < 5"), tokenizer_file()).collect()}
    assert min(got[i]["score"] for i in range(9)) > 0 > max(got[i]["score"] for i in range(9, 40))
    assert got[50]["score"] == got[51]["score"] == 0 and got[50]["target_loss"] is None
    pair, token = np.random.default_rng(0).integers(0, 5, (2, 500))
    losses = lm_score.token_losses(np.stack([pair, np.full(500, pair.sum()), token, np.full(500, token.sum())]), 500)
    assert np.isclose((2.0**-losses).sum(), 1)


@pytest.mark.parametrize("portion", [lm_score.PORTION, 100])  # many portions must give the same sums as one
def test_language_model_tells_words_of_like_spelling(spark, monkeypatch, portion):
    monkeypatch.setattr(lm_score, "PORTION", portion)
    first, second = "ДОМ САД 1234 USA NATO ", "МИР ЛЕС 5678 FBI OPEC "
    rows = [(i, (first if i % 2 else second) * 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lm_score.score_documents(docs, docs.where("doc_id % 2 = 1 and doc_id < 20"), tokenizer_file()).collect()
    assert len(got) == 40 and all((r["score"] > 0) == (r["id"] % 2 == 1) for r in got)
    # equal texts score alike, but for those of the target: their model lacks one copy, their own
    assert len({(r["id"] % 2, r["id"] % 2 and r["id"] < 20, round(r["score"], 9)) for r in got}) == 3


def plain_losses(texts: dict[int, str], doc: int, model: set[int], scale_to: set[int], size: int) -> float:
    """Mean loss of one document under a model of the other documents of ``model``, by counting in dictionaries."""
    encode = Tokenizer.from_file(tokenizer_file()).encode
    ids = {d: encode(t, add_special_tokens=False).ids for d, t in texts.items()}
    pair, context, token = Counter(), Counter(), Counter()
    for d in model - {doc}:
        for before, after in zip([None, *ids[d]], ids[d]):
            pair[before, after] += 1
            context[before] += 1
            token[after] += 1
    everything = token.total()
    scale = sum(len(ids[d]) for d in scale_to - {doc}) / everything
    prior, losses = lm_score.PRIOR, []
    for before, after in zip([None, *ids[doc]], ids[doc]):
        share = (token[after] * scale + prior / size) / (everything * scale + prior)
        losses.append(-np.log2((pair[before, after] * scale + prior * share) / (context[before] * scale + prior)))
    return float(np.mean(losses))


def test_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "PORTION", 60)
    rng = np.random.default_rng(4)
    words = ["river", "stone", "cloud", "the", "of", "né", "42", "\n"]
    texts = {i: " ".join(rng.choice(words, rng.integers(1, 30))) for i in range(12)} | {12: "the river", 13: "the river"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(20, None, "x"), (21, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, portion string")
    target = {0, 1, 2, 12, 21}
    size = TextTokenizer(open(tokenizer_file(), encoding="utf-8").read()).size
    got = {r["id"]: r for r in lm_score.score_documents(docs, docs.where(F.col("doc_id").isin(*target)), tokenizer_file()).collect()}
    assert len(got) == len(rows) and got[20]["score"] == got[21]["score"] == 0
    known = target & set(texts)
    for doc in texts:
        assert np.isclose(got[doc]["target_loss"], plain_losses(texts, doc, known, known, size))
        assert np.isclose(got[doc]["background_loss"], plain_losses(texts, doc, set(texts), known, size))


def test_scores_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm_score.score_documents(docs, docs, tokenizer_file()).count() == 0


def test_most_sequences_come_from_the_program():
    rng = np.random.default_rng(5)
    counts = dict(Counter(np.clip(rng.lognormal(5.5, 1, 20_000), 1, 2047).astype(int).tolist()))
    program = sum(int(times) for _, times in packing.fractional_configurations(counts, 2048))
    planned = sum(sequences for sequences, _ in packing.plan_sequences(counts, 2048))
    assert program > planned / 2
    assert planned <= 1.01 * sum(n * k for n, k in counts.items()) / 2048 + 1


def test_best_configuration_equals_trying_all():
    rng = np.random.default_rng(6)
    for _ in range(30):
        pieces = {int(n): int(rng.integers(1, 4)) for n in rng.integers(1, 15, 4)}
        worth = {n: float(rng.random()) * n for n in pieces}
        choices = product(*(range(k + 1) for k in pieces.values()))
        totals = [sum(worth[n] * k for n, k in zip(pieces, c)) for c in choices if sum(n * k for n, k in zip(pieces, c)) <= 20]
        found = packing.best_configuration(worth, pieces, 20)
        assert sum(n * k for n, k in found.items()) <= 20 and all(k <= pieces[n] for n, k in found.items())
        assert np.isclose(sum(worth[n] * k for n, k in found.items()), max(totals))


PAGE = """<html><body><header><h1>Site</h1><nav><a href=x>Home</a></nav></header><div class="cookie-notice">We use cookies</div>
<main><article><h1>Title &amp; more</h1><p class=lead>First <b>bold</b>text<br>line<p>Second&nbsp; para<ul><li>one<li><a href=y>two</a></ul>
<div class="ad">Buy</div><aside>side</aside><form><input>Name</form><section id="comments"><p>nice</p></section><p>Last.</article></main>
<footer>&copy; me</footer><script>var a="<p>x</p>"</script></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert got == {1: "Title & more\nFirst boldtext line\nSecond para\none\ntwo\nLast.", 2: "", 3: "", 4: "cut off"}


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 3])  # tiny blocks leave some pairs of blocks one-sided
def test_embedding_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:80] * 3 + rng.normal(size=(80, 16)) * 0.3, base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    got = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = dict(zip(*map(np.ndarray.tolist, local_roots(*np.nonzero(near)))))
    links = dict(enumerate((near.sum(1) - 1).tolist()))
    assert len(got) == len(rows)
    assert all((r["n_links"], r["component_id"]) == (links.get(r["vec_id"], 0), root.get(r["vec_id"], r["vec_id"])) for r in got)


@pytest.mark.parametrize("strong", [6, 10, 16, 64])
def test_lists_hold_links_of_correlated_vectors(strong):
    rng = np.random.default_rng(strong)
    x = rng.normal(size=(6000, 64)) * np.where(np.arange(64) < strong, 1, 0.1)
    x[3000:] = x[:3000] + rng.normal(size=(3000, 64)) * np.where(np.arange(64) < strong, 0.3, 0.03)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    q = embedding_dedup.fit(x, len(x))
    i, j = np.nonzero(np.triu(x @ x.T >= 0.9, 1))
    own = embedding_dedup.nearest(x, q.lists)
    visits = q.probes(x, own, q.margins(np.sqrt(0.2)))
    one, other = visits[i, own[j]], visits[j, own[i]]
    assert (one | other).mean() > 0.98
    assert not (one & other & (own[i] != own[j])).any()  # no pair is compared from both ends


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pipeline_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns
        docs = left.checkpoint()
    assert 0 < docs.count() < 1000
