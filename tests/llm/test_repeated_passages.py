"""Repeated passages against runs of words compared one by one. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from carecohort.llm import paragraph_dedup
from carecohort.llm.paragraph_dedup import repeated_passages

SCHEMA = "doc_id long, text string, row string, node long, start int"


def prose(n: int, rng: np.random.Generator) -> list[str]:
    return ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(n)]


def wrapped(words: list[str], width: int) -> str:
    return "\n".join(" ".join(words[i : i + width]) for i in range(0, len(words), width))


def sharing(texts: dict[int, str], run: int) -> set[int]:
    """Ids of the texts that hold a run of words which also stands elsewhere."""
    where = defaultdict(set)
    for doc, text in texts.items():
        words = text.lower().split()
        for i in range(len(words) - run + 1):
            where[" ".join(words[i : i + run])].add((doc, i))
    return {doc for places in where.values() if len(places) > 1 for doc, _ in places}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    passages, out = [prose(n, rng) for n in (50, 55, 80, 300)], {}
    for doc in range(120):
        words = prose(int(rng.integers(0, 250)), rng)
        if doc % 3 == 0:  # somewhere inside other text
            at = int(rng.integers(0, len(words) + 1))
            words = words[:at] + passages[doc // 3 % 4] + words[at:]
        out[doc] = wrapped(words, int(rng.choice([9, 12, 40, 10_000])))
    return out


def found(spark, rows: list[tuple]) -> list:
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    return repeated_passages(table.repartition(5)).collect()


@pytest.mark.parametrize("block", [512, 2])
def test_passages_are_found_wherever_they_stand(spark, texts, monkeypatch, block):
    monkeypatch.setattr(paragraph_dedup, "BLOCK", block)
    rows = found(spark, list(texts.items()))
    assert {r["doc_id"] for r in rows} == sharing(texts, 50) == set(range(0, 120, 3))
    for r in rows:
        stretch = texts[r["doc_id"]][r["start"] : r["end"]].split()
        assert len(stretch) == r["n_words"] and (r["n_words"] >= 25)
    # the first documents keep the four passages, all others lose them
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(12, 120, 3))


def test_documents_of_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"] for r in repeated_passages(docs).collect()}
    assert sharing(texts, 50) <= got <= sharing(texts, 8)


def test_edited_paragraphs_repeated_rows_and_odd_texts(spark):
    rng = np.random.default_rng(5)
    line, other, alone = prose(120, rng), prose(40, rng), prose(70, rng)
    edited = line.copy()
    edited[60] = "edited"
    odd = [(0, None), (1, ""), (2, " \t\n"), (3, "x" * 100_000), (4, "a " * 50_000), (5, "É é " * 9), (6, " ".join(alone))]
    rows = [(7, " ".join(line)), (8, " ".join(edited).upper()), (9, " ".join(other)), (9, " ".join(other)), (None, "\n" + " ".join(other))]
    got = found(spark, odd + rows)
    of = lambda doc: [r for r in got if r["doc_id"] == doc]
    whole = [r for r in of(7) + of(8) if r["n_words"] == 120]
    assert sorted(r["kept"] for r in whole) == [False, True]
    assert [r["kept"] for r in of(None)] == [True] and [r["kept"] for r in of(9)] == [False, False]
    assert not any(of(doc) for doc in (0, 1, 2, 3, 5, 6))
    assert found(spark, odd[:3]) == []


def test_near_copies_of_paragraphs_are_found(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    lines = [(r["doc_id"], line.lower().split()) for r in docs.collect() for line in (r["text"] or "").split("\n")]
    sets = [(doc, {tuple(w[i : i + 5]) for i in range(len(w) - 4)}) for doc, w in lines if len(w) >= 20]
    alike = lambda a, b: a & b and len(a & b) >= 0.8 * len(a | b)
    want = {doc for i, (doc, a) in enumerate(sets) for j, (_, b) in enumerate(sets) if i != j and alike(a, b)}
    assert want and want <= {r["doc_id"] for r in repeated_passages(docs).collect()}
