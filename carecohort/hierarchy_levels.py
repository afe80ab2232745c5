"""Organisation hierarchy levels.

Each level has a display name (for captions) and a dashboard variable name
(for drill-down links). Line-list sheets name levels 1 to 6 in fixed columns;
an empty level-1 cell means the national 'Global' root and an empty level-3
cell an 'UNKNOWN' facility, other empty levels are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# (level, display name, dashboard variable name)
HIERARCHY_LEVELS = (
    (1, "Region", "region"),
    (2, "District", "district"),
    (3, "Facility", "facility"),
    (4, "Sub-Facility", "sub_facility"),
    (5, "Village", "village"),
    (6, "Level 6", "level_6"),
    (7, "Level 7", "level_7"),
    (8, "Level 8", "level_8"),
    (9, "Level 9", "level_9"),
    (10, "Level 10", "level_10"),
)

# (level, line-list column, name used when the cell is empty or NULL)
LINE_LIST_LEVELS = (
    (1, "wilayah", "Global"),
    (2, "district", None),
    (3, "puskesmas", "UNKNOWN"),
    (4, "shc", None),
    (5, "village", None),
    (6, "small_village", None),
)

#: Drill-down captions name the child level only down to this level; deeper ones read "Sub-unit".
DEEPEST_NAMED_CHILD_LEVEL = 4
GENERIC_CHILD_LABEL = "Sub-unit"

LEVELS_SCHEMA = "level int, display_name string, var_name string"


def hierarchy_levels(spark: SparkSession, levels=HIERARCHY_LEVELS) -> DataFrame:
    """The level table as a DataFrame (10 rows)."""
    return spark.createDataFrame(list(levels), LEVELS_SCHEMA)


def configured_levels(spark: SparkSession) -> DataFrame:
    """The levels that line-list sheets name, as every ingestion run stores them."""
    return hierarchy_levels(spark, HIERARCHY_LEVELS[: len(LINE_LIST_LEVELS)])


def sync_levels(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert level rows by ``level``: incoming names overwrite, other levels stay."""
    kept = current.join(incoming.select("level"), "level", "left_anti")
    return kept.unionByName(incoming.select("level", "display_name", "var_name"))
