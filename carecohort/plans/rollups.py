"""Monthly indicators rolled up to every unit of the hierarchy.

A unit's rows count for itself and each of its ancestors (the lineage), so the
totals of any region, district or facility are one join and one aggregation.
Counts add up exactly because every patient belongs to one unit. Rows with a
NULL unit belong to no subtree and are left out. The lineage is materialised
by the closure, so its exact size is known to the planner, which broadcasts it
only while it is below the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.plans import dm, htn, overdue
from carecohort.plans.hierarchy import org_lineage_of
from carecohort.plans.htn import CATEGORY_COLUMNS, pct
from carecohort.tables import Tables


def roll_up(view: DataFrame, lineage: DataFrame, keys: list[str], sums: list[str], fill_zero: bool = False) -> DataFrame:
    """Sum ``sums`` of ``view`` per (keys, ancestor_id) over each unit's ancestors."""
    lin = lineage.select("org_unit_id", "ancestor_id")
    j = view.filter(F.col("org_unit_id").isNotNull()).join(lin, "org_unit_id")
    aggs = []
    for c in sums:
        s = F.sum(c)
        aggs.append((F.coalesce(s, F.lit(0)) if fill_zero else s).cast("long").alias(c))
    return j.groupBy(*keys, "ancestor_id").agg(*aggs)


def registrations_by_ancestor(t: Tables, as_of: dt.date) -> DataFrame:
    view = htn.patients_registered(t, as_of)
    return roll_up(view, org_lineage_of(t.org_units), ["ref_month"], ["cumulative_number_of_patients", "nb_new_patients"])


def htn_indicators_by_ancestor(t: Tables, as_of: dt.date) -> DataFrame:
    view = htn.patients_category(t, as_of)
    r = roll_up(view, org_lineage_of(t.org_units), ["ref_month"], list(CATEGORY_COLUMNS), fill_zero=True)
    return r.withColumn(
        "controlled_pct", pct("nb_patients_controlled", "nb_patients_under_care_registered_before_the_past_3_months")
    )


def dm_indicators_by_ancestor(t: Tables, as_of: dt.date) -> DataFrame:
    view = dm.dm_measures(t, as_of)
    return roll_up(view, org_lineage_of(t.org_units), ["ref_month"], list(dm.DM_MEASURES), fill_zero=True)


def overdue_by_ancestor(t: Tables, as_of: dt.date) -> DataFrame:
    measures = ("overdue_on_first", "overdue_patients_called", "overdue_returned_to_care")
    parts = [
        overdue.overdue_start_of_month(t, as_of),
        overdue.overdue_patients_called(t),
        overdue.overdue_returned_to_care(t),
    ]
    view = parts[0]
    for p in parts[1:]:
        view = view.unionByName(p, allowMissingColumns=True)
    r = roll_up(view, org_lineage_of(t.org_units), ["ref_month"], list(measures), fill_zero=True)
    return r.withColumn("return_pct", pct("overdue_returned_to_care", "overdue_patients_called"))
