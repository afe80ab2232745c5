"""Interval numbers of trees against ancestor walks, and one user's list against the lists of all users."""

from __future__ import annotations

import random

from carecohort.operators.closure import ancestor_pairs
from carecohort.operators.intervals import tree_intervals
from carecohort.plans import access
from carecohort.tables import load_tables


def test_ranges_hold_exactly_the_nodes_below(spark):
    rng = random.Random(3)
    parents = {i: rng.choice([None, *range(max(1, i - 20), i)]) if i > 1 else None for i in range(1, 120)}
    parents |= {200: 202, 201: 200, 202: 201, 203: 201, 204: 203, 210: 210, 211: 210, 220: 999}  # loops, a missing parent
    nodes = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    found = {r["node"]: r for r in tree_intervals(nodes).collect()}
    assert sorted(r["place"] for r in found.values()) == list(range(1, len(parents) + 1))
    below = {(a, n) for a, r in found.items() for n, o in found.items() if r["first"] <= o["place"] <= r["last"]}
    assert below == {(r["ancestor"], r["node"]) for r in ancestor_pairs(nodes).collect()}
    assert {r["node"]: r for r in tree_intervals(nodes).collect()} == found


def test_no_nodes_have_no_intervals(spark):
    assert tree_intervals(spark.createDataFrame([], "id long, parent_id long")).count() == 0


def test_one_users_list_equals_their_share_of_all_lists(spark, sf0001):
    t = load_tables(spark, sf0001)
    everyone = access.user_scoped_overdue_patients(t).collect()
    scopes = access.user_landing_scope(t).join(access.user_access_level(t), "user_id").collect()
    # one user of each kind
    users = {(r["scope"], r["access_level"], r["facility_id"] is None): r["user_id"] for r in scopes}
    intervals = access.org_unit_intervals(t).cache()
    sizes = []
    for user in [*users.values(), -1]:
        got = sorted(r["patient_id"] for r in access.overdue_patients_of_user(t, user, intervals).collect())
        assert got == sorted(r["patient_id"] for r in everyone if r["user_id"] == user)
        sizes.append(len(got))
    assert max(sizes) > 0 == min(sizes)
