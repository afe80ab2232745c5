"""Source mixing: targets against plain sharing, rates against bisection. All texts are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size int, target string, quality double"


def made_up() -> list[tuple]:
    rng = np.random.default_rng(1)
    sources = [None, "", "a", "b", "É", "tiny", "z"]
    share = [0.1, 0.1, 0.35, 0.2, 0.1, 0.01, 0.14]
    own = rng.choice(len(sources), 3000, p=share)
    sizes = np.clip(rng.lognormal(3, 1, 3000), 1, 2000).astype(int)
    rows = [(i, " \t".join(["w"] * int(n)), sources[s], 1, "t", float(i % 4)) for i, (n, s) in enumerate(zip(sizes, own))]
    return rows + [(9000, None, "a", 1, "t", 1.0), (9001, "", "b", 1, "t", None), (9002, " \n ", "only blank", 1, "t", 1.0), (None, "x y", "a", 1, "t", 1.0), rows[5]]


def plain_targets(sizes: dict[str | None, int]) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] >= 3 * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(7)


def test_every_source_comes_near_its_target(docs):
    got = mix_sources(docs).collect()
    assert len(got) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in docs.collect():
        sizes[row["source"]] += len((row["text"] or "").split())
    want = plain_targets(sizes)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == sizes[r["source"]] and r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9)
        assert math.isclose(r["rate"] * r["source_size"], r["target"], rel_tol=1e-6)
    assert all(abs(taken[s] - want[s]) <= max(3, 0.001 * want[s]) for s in want)
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_base_rates_are_tilted_by_one_factor_per_source(docs):
    got = [r for r in mix_sources(docs, base=F.col("quality")).collect() if r["source"] == "b" and r["id"] < 9000]
    by_quality = {q: {r["rate"] for r in got if r["id"] % 4 == q} for q in range(4)}
    assert by_quality[0] == {0.0} and all(len(rates) == 1 for rates in by_quality.values())
    one, two, three = (by_quality[q].pop() for q in (1, 2, 3))
    assert math.isclose(min(3, 2 * one), two, rel_tol=1e-6) and math.isclose(min(3, 3 * one), three, rel_tol=1e-6)
    assert math.isclose(sum(r["rate"] * r["size"] for r in got), got[0]["target"], rel_tol=1e-6)


def test_tables_without_words(docs):
    assert mix_sources(docs.where("false")).count() == 0
    assert [tuple(r) for r in mix_sources(docs.where("doc_id = 9000")).select("size", "target", "taken").collect()] == [(0, 0.0, 0)]
