"""Building units from name chains, level table upserts, row scoping."""

from __future__ import annotations

from carecohort.hierarchy_levels import hierarchy_levels, sync_levels
from carecohort.plans.access import scope_rows
from carecohort.plans.ingest import build_org_units

LEVELS = "level_1 string, level_2 string, level_3 string, level_4 string, level_5 string, level_6 string"


def test_chains_reuse_existing_units_and_skip_missing_levels(spark):
    # made-up unit names
    stored = spark.createDataFrame(
        [(1, "Region A", 1, None), (2, "District A1", 2, 1), (3, "Facility X", 3, 2)], "id long, name string, level int, parent_id long"
    )
    chains = spark.createDataFrame(
        [
            ("Region A", "District A1", "Facility X", "SHC X1", None, None),
            ("Region A", None, "Facility X", None, "Village V", None),  # level 2 and 4 skipped
            ("Region A", "District A1", "facility x", None, None, None),  # case makes a new unit
        ],
        LEVELS,
    )
    table, ids = build_org_units(chains, stored)
    rows = {r.name + "@" + str(r.level): r for r in table.collect()}
    by_path = {r.path: r.id for r in ids.collect()}
    assert by_path["1:Region A > 2:District A1 > 3:Facility X"] == 3
    assert rows["SHC X1@4"].parent_id == 3
    direct = by_path["1:Region A > 3:Facility X"]
    assert direct not in (1, 2, 3) and rows["Village V@5"].parent_id == direct
    assert len([r for r in table.collect() if r.name == "Facility X"]) == 2
    # applying the same chains to the result adds nothing
    again, _ = build_org_units(chains, table)
    assert again.count() == table.count()


def test_level_sync_overwrites_by_level(spark):
    current = hierarchy_levels(spark)
    incoming = spark.createDataFrame([(1, "Province", "province"), (11, "Level 11", "level_11")], "level int, display_name string, var_name string")
    out = {r.level: (r.display_name, r.var_name) for r in sync_levels(current, incoming).collect()}
    assert out[1] == ("Province", "province") and out[2] == ("District", "district") and len(out) == 11


def test_scope_rows_keeps_visible_units_only(spark):
    visible = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "user_id long, org_unit_id long")
    rows = spark.createDataFrame([(10, "a"), (12, "b"), (13, "c"), (None, "d")], "org_unit_id long, v string")
    got = sorted((r.user_id, r.v) for r in scope_rows(rows, visible).collect())
    assert got == [(1, "a"), (2, "b")]
    assert [r.v for r in scope_rows(rows, visible, user_id=2).collect()] == ["b"]
