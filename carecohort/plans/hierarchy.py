"""Organisation hierarchy: lineage, descendants, names, links and checks.

The unit tree may have any depth, skipped levels, several roots, and (in bad
data) parent cycles; the lineage comes from :func:`ancestor_pairs`, a
walk of every unit up its parent chain, and everything else is derived from it with
joins and per-unit aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.hierarchy_levels import (
    DEEPEST_NAMED_CHILD_LEVEL,
    GENERIC_CHILD_LABEL,
    hierarchy_levels,
)
from carecohort.operators.closure import END_LOOP, END_ROOT, ancestor_pairs, ancestor_paths
from carecohort.operators.intervals import tree_intervals
from carecohort.tables import Tables

NAMED_LEVELS = range(1, 7)
BREADCRUMB_SEPARATOR = " > "


def org_lineage_of(org_units: DataFrame) -> DataFrame:
    """(org_unit_id, ancestor_id, ancestor_level, ancestor_name), itself included."""
    pairs = ancestor_pairs(org_units.select("id", "parent_id"))
    info = org_units.select(
        F.col("id").alias("ancestor"), F.col("level").alias("ancestor_level"), F.col("name").alias("ancestor_name")
    )
    return pairs.join(info, "ancestor").select(
        F.col("node").alias("org_unit_id"), F.col("ancestor").alias("ancestor_id"), "ancestor_level", "ancestor_name"
    )


def org_lineage(t: Tables) -> DataFrame:
    return org_lineage_of(t.org_units)


def org_descendants(t: Tables) -> DataFrame:
    """(org_unit_id, descendant_id): every unit below a unit, itself included."""
    return org_lineage(t).select(F.col("ancestor_id").alias("org_unit_id"), F.col("org_unit_id").alias("descendant_id"))


def org_unit_intervals(t: Tables) -> DataFrame:
    """(org_unit_id, place, first_place, last_place): the units below a unit, itself included, have places in its range."""
    return tree_intervals(t.org_units).select(
        F.col("node").alias("org_unit_id"), "place", F.col("first").alias("first_place"), F.col("last").alias("last_place")
    )


def org_ancestor_names(t: Tables) -> DataFrame:
    """Per unit, the name of its ancestor at each level 1-6 (smallest id if several)."""
    lin = org_lineage(t)
    aggs = [
        F.min(F.when(F.col("ancestor_level") == k, F.struct("ancestor_id", "ancestor_name")))
        .getField("ancestor_name")
        .alias(f"level_{k}_name")
        for k in NAMED_LEVELS
    ]
    return lin.groupBy("org_unit_id").agg(*aggs)


def org_breadcrumbs(t: Tables) -> DataFrame:
    """Per unit, its ancestors' names by level then id, joined with ' > '."""
    lin = org_lineage(t)
    path = F.array_sort(F.collect_list(F.struct("ancestor_level", "ancestor_id", "ancestor_name")))
    return lin.groupBy("org_unit_id").agg(
        F.array_join(F.transform(path, lambda x: x["ancestor_name"]), BREADCRUMB_SEPARATOR).alias("breadcrumb")
    )


def org_drill_urls(t: Tables, url_prefix: str = "/d/drilldown?") -> DataFrame:
    """Per unit, the drill-down link carrying its ancestors' ids as level variables."""
    lin = org_lineage(t)
    levels = hierarchy_levels(t.spark).select(F.col("level").alias("ancestor_level"), "var_name")
    parts = lin.join(F.broadcast(levels), "ancestor_level").select(
        "org_unit_id",
        F.struct(
            "ancestor_level",
            "ancestor_id",
            F.concat(F.lit("var-"), F.col("var_name"), F.lit("="), F.col("ancestor_id").cast("string")).alias("p"),
        ).alias("part"),
    )
    urls = parts.groupBy("org_unit_id").agg(
        F.concat(
            F.lit(url_prefix),
            F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda x: x["p"]), "&"),
        ).alias("drill_url")
    )
    return t.org_units.select(F.col("id").alias("org_unit_id")).join(urls, "org_unit_id", "left")


def org_child_level_names(t: Tables) -> DataFrame:
    """Per unit, the caption of the level below it."""
    levels = hierarchy_levels(t.spark).select(F.col("level").alias("_child_level"), "display_name")
    u = t.org_units.select(F.col("id").alias("org_unit_id"), (F.col("level") + 1).alias("_child_level"))
    j = u.join(F.broadcast(levels), "_child_level", "left")
    label = F.when(F.col("_child_level") > DEEPEST_NAMED_CHILD_LEVEL, F.lit(GENERIC_CHILD_LABEL)).otherwise(
        F.coalesce(F.col("display_name"), F.lit(GENERIC_CHILD_LABEL))
    )
    return j.select("org_unit_id", label.alias("child_level_name"))


def org_hierarchy_issues(t: Tables) -> DataFrame:
    """(org_unit_id, issue): 'cycle', 'no_root', 'level_not_below_parent', 'missing_parent'."""
    units = t.org_units.select("id", "parent_id", "level")
    paths = ancestor_paths(units.select("id", "parent_id"))
    cycle = paths.filter((F.col("end") == END_LOOP) & (F.col("closing_id") == F.col("node"))).select(
        F.col("node").alias("org_unit_id"), F.lit("cycle").alias("issue")
    )
    no_root = paths.filter(F.col("end") != END_ROOT).select(
        F.col("node").alias("org_unit_id"), F.lit("no_root").alias("issue")
    )
    parents = units.select(F.col("id").alias("parent_id"), F.col("level").alias("_parent_level"))
    withp = units.filter(F.col("parent_id").isNotNull()).join(parents, "parent_id", "left")
    missing = withp.filter(F.col("_parent_level").isNull()).select(
        F.col("id").alias("org_unit_id"), F.lit("missing_parent").alias("issue")
    )
    level = withp.filter(F.col("_parent_level") >= F.col("level")).select(
        F.col("id").alias("org_unit_id"), F.lit("level_not_below_parent").alias("issue")
    )
    return cycle.unionByName(no_root).unionByName(missing).unionByName(level)


def ambiguous_org_names(t: Tables) -> DataFrame:
    """Names (exact) held by two or more units, with their count, smallest id and levels."""
    return (
        t.org_units.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.min("id").alias("min_id"),
            F.array_sort(F.collect_set("level")).alias("levels"),
        )
        .filter(F.col("units") >= 2)
    )
