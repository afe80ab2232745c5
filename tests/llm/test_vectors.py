"""Clustering and hard negatives against plain versions. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort.llm import hard_negatives
from carecohort.llm.clustering import cluster_vectors
from carecohort.llm.vectors import LARGEST

NAN, INF = float("nan"), float("inf")


def made_up(n: int, width: int, groups: int = 9) -> list[tuple]:
    """(id, label, vector) around a few centres, with repeated vectors and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(groups, width))
    own = rng.integers(0, groups, n)
    x = (centres[own] + rng.normal(scale=0.4, size=(n, width))).astype(np.float32) / 8
    x[n // 2 : n // 2 + 20] = x[0]
    rows = [(i, int(own[i] + i % 2) % groups, row.tolist()) for i, row in enumerate(x)]
    odd = [None, [], [1.0], [NAN] * width, [INF] * width, [None] * width, [1e30] * width, [0.0] * width, [-1e30] + [0.0] * (width - 1)]
    return rows + [(5000 + 100 * i, i % groups, v) for i, v in enumerate(odd)] + [(None, 1, rows[3][2]), (9001, None, rows[4][2])]


def whole(vector: list[float], scale: int) -> list[int]:
    return [max(-LARGEST, min(LARGEST, math.floor(x * scale))) for x in vector]


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows: list[tuple], k: int, rounds: int, width: int, scale: int) -> dict:
    kept = [(i, whole(v, scale)) for i, _, v in rows if usable(v) and len(v) == width]
    hashed = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, v) for i, v in kept if i is not None)
    centres = [v for _, _, v in hashed[:k]]
    for turn in range(rounds + 1):
        gaps = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        own = [g.index(min(g)) for g in gaps]
        if turn < rounds:
            for c in range(k):
                members = [v for (_, v), o in zip(kept, own) if o == c]
                centres[c] = [sum(p) // len(members) for p in zip(*members)] if members else centres[c]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (o, min(g), digest[o]) for (i, _), o, g in zip(kept, own, gaps)}


def test_clusters_equal_plain_k_means(spark):
    rows = made_up(300, 6)
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, label int, embedding array<float>, cluster int, vector string")
    got = cluster_vectors(table.repartition(5), clusters=8, width=6).collect()
    want = plain_clusters(rows, 8, 3, 6, 64)
    assert len(got) == len(want)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == want
    of = defaultdict(int)
    for cluster, distance, _ in want.values():
        of[cluster] += distance
    assert all(r["cluster_inertia"] == of[r["cluster"]] and r["inertia"] == sum(of.values()) for r in got)


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    table = spark.createDataFrame(made_up(40, 4), "vec_id long, label int, embedding array<double>")
    assert cluster_vectors(table.where("vec_id < 3"), width=4).select("distance").distinct().collect() == [(0,)]
    assert cluster_vectors(table.where("vec_id < 0"), width=4).count() == 0
    assert cluster_vectors(table, width=5).count() == 0


def plain_triples(rows: list[tuple], scale: int = 256) -> set:
    kept = [(i, label, whole(v, scale)) for i, label, v in rows if usable(v) and i is not None and label is not None]
    out = set()
    for anchor, label, v in (r for r in kept if r[0] % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, other, w in kept if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(i, -s) for s, i, same in scored if not same and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:10], 1)}
    return out


@pytest.mark.parametrize("block", [8_192, 60])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block // 2)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", block)
    rows = made_up(400, 20)
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, label int, embedding array<float>, block int, score string")
    got = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = plain_triples(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want and len(want) > 300


def test_no_anchor_gives_no_negatives(spark):
    table = spark.createDataFrame(made_up(20, 4), "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_summaries_rule_out_most_pairs_of_separate_groups():
    rng = np.random.default_rng(0)
    of = lambda sign: hard_negatives.Vectors.of((sign * 100 + rng.normal(scale=5, size=(200, 32))).astype(int))
    a, b, c = of(1), of(1), of(-1)
    both = hard_negatives.Vectors.of(np.concatenate([b.values, c.values]))
    allowed = np.ones((200, 400), bool)
    i, j, score = hard_negatives.scores_between(a, both, allowed, np.zeros(200), np.full(200, 1e18))
    assert not allowed[:, 200:].any() and len(i) == 200 * 200 and (j < 200).all()
    assert (score == (a.values[i] * b.values[j]).sum(1)).all()
