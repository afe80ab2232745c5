"""Operators against brute-force Python versions on small generated rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carecohort.operators.carry import carry_forward, stamp
from carecohort.operators.closure import ancestor_pairs, ancestor_paths
from carecohort.operators.running import running_counts


def _events(seed: int):
    rnd = random.Random(seed)
    rows = []
    for key in range(1, 25):
        months = sorted(rnd.sample(range(0, 40), rnd.randint(1, 8)))
        for m in months:
            a = rnd.randint(0, 99) if rnd.random() < 0.6 else None
            b = rnd.randint(0, 99) if rnd.random() < 0.4 else None
            rows.append((key, m, a, b))
    return rows


def test_carry_forward_matches_brute_force(spark):
    rows = _events(7)
    df = spark.createDataFrame(rows, "k int, m int, a int, b int").select(
        "k", "m",
        F.when(F.col("a").isNotNull(), stamp(F.col("m"), v=F.col("a"))).alias("a"),
        F.when(F.col("b").isNotNull(), stamp(F.col("m"), v=F.col("b"))).alias("b"),
    )
    for horizon in (None, 12, 3):
        out = carry_forward(df, "k", "m", ["a", "b"], last_idx=45, first_idx=5, horizon=horizon)
        got = {(r.k, r.ref_idx): (r.a.v if r.a else None, r.b.v if r.b else None) for r in out.collect()}
        want = {}
        by_key = {}
        for k, m, a, b in rows:
            by_key.setdefault(k, []).append((m, a, b))
        for k, evs in by_key.items():
            for month in range(5, 46):
                past = [e for e in evs if e[0] <= month]
                if not past:
                    continue
                last_event = max(e[0] for e in past)
                if horizon is not None and last_event + horizon <= month:
                    continue

                def latest(i):
                    vals = [(e[0], e[i]) for e in past if e[i] is not None]
                    if not vals:
                        return None
                    at, v = max(vals)
                    return None if horizon is not None and at + horizon <= month else v

                want[(k, month)] = (latest(1), latest(2))
        assert got == want, horizon


def test_running_counts_matches_brute_force(spark):
    rnd = random.Random(3)
    members = []
    for i in range(200):
        unit = rnd.choice([1, 2, 3, None])
        start = rnd.randint(0, 30)
        stop = rnd.choice([None, rnd.randint(-5, 40)])
        members.append((unit, start, stop))
    df = spark.createDataFrame(members, "u int, s int, e int")
    for with_stop in (False, True):
        out = running_counts(df, "u", "s", 35, stop="e" if with_stop else None)
        got = {(r.u, r.ref_idx): (r.active, r.added) for r in out.collect()}
        want = {}
        for unit in {m[0] for m in members}:
            mine = [m for m in members if m[0] == unit and m[1] <= 35 and (not with_stop or m[2] is None or m[2] >= m[1])]
            if not mine:
                continue
            first = min(m[1] for m in mine)
            for month in range(first, 36):
                active = sum(1 for m in mine if m[1] <= month and (not with_stop or m[2] is None or month <= m[2]))
                added = sum(1 for m in mine if m[1] == month)
                if with_stop and active == 0:
                    continue
                want[(unit, month)] = (active, added)
        assert got == want, with_stop


def test_ancestor_paths_cycles_deep_chains_and_missing_parents(spark):
    # a 20-level chain (more than two walk batches), a 2-cycle with a child, a 3-cycle, a missing parent
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 21)]
    rows += [(100, 101), (101, 100), (102, 100)]
    rows += [(200, 201), (201, 202), (202, 200)]
    rows += [(300, 999), (301, 300)]
    nodes = spark.createDataFrame(rows, "id long, parent_id long")
    paths = {r.node: (list(r.path), r.end, r.closing_id) for r in ancestor_paths(nodes).collect()}
    assert paths[20][0] == list(range(20, 0, -1)) and paths[20][1] == "root"
    assert paths[100] == ([100, 101], "loop", 100)
    assert paths[102] == ([102, 100, 101], "loop", 100)
    assert paths[201] == ([201, 202, 200], "loop", 201)
    assert paths[301] == ([301, 300], "missing_parent", None)
    pairs = {(r.node, r.ancestor) for r in ancestor_pairs(nodes).collect()}
    assert all((n, n) in pairs for n, _ in rows)
    assert len([p for p in pairs if p[0] == 20]) == 20
