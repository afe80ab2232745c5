"""Who may see what: facility scoping of dashboard users by team membership.

Facility teams are named ``tk_facility_view_patients_<slug>`` (charts and the
patient-level overdue list) or ``tk_facility_view_aggregated_<slug>`` (charts
only); a team ending in ``_ALL`` grants every facility. A user's facility is
the level-3 unit whose name, trimmed, lower-cased and with white space runs
replaced by ``_``, equals the slug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecohort.functions.text import facility_slug
from carecohort.plans.hierarchy import org_lineage_of, org_unit_intervals
from carecohort.plans.overdue import overdue_patients
from carecohort.tables import Tables

TEAM_PREFIX = "tk_facility_view_"
PATIENTS_TEAM_PREFIX = "tk_facility_view_patients_"
AGGREGATED_TEAM_PREFIX = "tk_facility_view_aggregated_"
ALL_FACILITIES_SUFFIX = "_ALL"
FACILITY_LEVEL = 3

#: Global users see every unit; their (user, unit) pairs are formed by an
#: equi-join on this many unit buckets so the work spreads over many tasks.
PAIR_BUCKETS = 64


def _user_teams(t: Tables) -> DataFrame:
    m = t.team_members.select("user_id", "team_id")
    teams = t.teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return m.join(teams, "team_id")


def _users(t: Tables) -> DataFrame:
    return t.app_users.select(F.col("id").alias("user_id"), "is_admin")


def user_facility_slug(t: Tables) -> DataFrame:
    """Per user, the smallest facility slug among their facility-view teams, or ''."""
    name = F.col("team_name")
    candidate = name.like(TEAM_PREFIX + "%") & ~name.endswith(ALL_FACILITIES_SUFFIX)
    slug = F.regexp_replace(name, "^(" + PATIENTS_TEAM_PREFIX + "|" + AGGREGATED_TEAM_PREFIX + ")", "")
    slugs = _user_teams(t).filter(candidate).groupBy("user_id").agg(F.min(slug).alias("facility_slug"))
    return _users(t).join(slugs, "user_id", "left").select(
        "user_id", F.coalesce("facility_slug", F.lit("")).alias("facility_slug")
    )


def user_facility_id(t: Tables) -> DataFrame:
    """Per user, the smallest id of a level-3 unit whose slug equals theirs, as text ('' if none)."""
    slugs = user_facility_slug(t)
    units = t.org_units.filter(F.col("level") == FACILITY_LEVEL).select(
        F.col("id").alias("_unit_id"), facility_slug("name").alias("facility_slug")
    )
    matched = slugs.filter(F.col("facility_slug") != "").join(units, "facility_slug").groupBy("user_id").agg(
        F.min("_unit_id").alias("_unit_id")
    )
    return slugs.join(matched, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_unit_id").cast("string"), F.lit("")).alias("facility_id")
    )


def user_is_global(t: Tables) -> DataFrame:
    """1 for administrators and members of an all-facilities team, else 0."""
    all_teams = _user_teams(t).filter(F.col("team_name").endswith(ALL_FACILITIES_SUFFIX)).select("user_id").distinct()
    u = _users(t).join(all_teams.withColumn("_all", F.lit(True)), "user_id", "left")
    flag = F.coalesce(F.col("is_admin"), F.lit(False)) | F.col("_all").isNotNull()
    return u.select("user_id", flag.cast("int").alias("is_global"))


def user_access_level(t: Tables) -> DataFrame:
    """'patients' (charts and overdue list), 'aggregated' (charts only) or 'none'."""
    name = F.col("team_name")
    grants = _user_teams(t).groupBy("user_id").agg(
        F.max(name.startswith(PATIENTS_TEAM_PREFIX).cast("int")).alias("_p"),
        F.max(name.startswith(AGGREGATED_TEAM_PREFIX).cast("int")).alias("_a"),
    )
    u = _users(t).join(grants, "user_id", "left")
    level = F.when(F.col("_p") == 1, "patients").when(F.col("_a") == 1, "aggregated").otherwise("none")
    return u.select("user_id", level.alias("access_level"))


def user_landing_scope(t: Tables) -> DataFrame:
    """'facility' (with its unit id, NULL if the slug matches none) or 'global'."""
    g = user_is_global(t)
    s = user_facility_slug(t)
    f = user_facility_id(t)
    j = g.join(s, "user_id").join(f, "user_id")
    facility = (F.col("is_global") == 0) & (F.col("facility_slug") != "")
    return j.select(
        "user_id",
        F.when(facility, "facility").otherwise("global").alias("scope"),
        F.when(facility & (F.col("facility_id") != ""), F.col("facility_id").cast("bigint")).alias("facility_id"),
    )


def facility_access_grants(t: Tables) -> DataFrame:
    """What each user may see: one row per granted facility, or one with a NULL facility for all of them.

    The rows grow with users and their teams, not with users times units; a
    dashboard reads one user's grants and filters by them. ``patient_lists``
    tells whether the grant covers patient lists or charts only.
    """
    name = F.col("team_name")
    lists, charts = name.startswith(PATIENTS_TEAM_PREFIX), name.startswith(AGGREGATED_TEAM_PREFIX)
    every = name.endswith(ALL_FACILITIES_SUFFIX)
    slug = F.when(lists, F.substring(name, len(PATIENTS_TEAM_PREFIX) + 1, 1 << 20))
    slug = slug.otherwise(F.substring(name, len(AGGREGATED_TEAM_PREFIX) + 1, 1 << 20))
    teams = _user_teams(t).where(every | lists | charts).select(
        "user_id", every.alias("every"), lists.alias("lists"), F.when(~every & (slug != ""), slug).alias("slug")
    )
    units = t.org_units.where(F.col("level") == FACILITY_LEVEL).groupBy(facility_slug("name").alias("slug")).agg(
        F.min("id").alias("facility_id")
    )
    by_team = _users(t).join(teams, "user_id").join(units, "slug", "left").where("every or facility_id is not null")
    by_team = by_team.select("user_id", "facility_id", (F.coalesce("is_admin", F.lit(False)) | F.col("lists")).alias("lists"))
    admins = _users(t).where("is_admin").select("user_id", F.lit(None).cast("long").alias("facility_id"), F.lit(True).alias("lists"))
    return by_team.unionByName(admins).groupBy("user_id", "facility_id").agg(F.max("lists").alias("patient_lists"))


def _global_pairs(users: DataFrame, items: DataFrame, item_key: str) -> DataFrame:
    """Every (user, item) pair, as an equi-join on an item bucket."""
    b = F.pmod(F.xxhash64(F.col(item_key)), F.lit(PAIR_BUCKETS))
    items_b = items.withColumn("_bucket", b)
    users_b = users.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))))
    return users_b.join(items_b, "_bucket").drop("_bucket")


def user_visible_units_of(t: Tables, scope: DataFrame) -> DataFrame:
    lin = org_lineage_of(t.org_units).select("org_unit_id", "ancestor_id")
    facility = scope.filter((F.col("scope") == "facility") & F.col("facility_id").isNotNull()).select(
        "user_id", F.col("facility_id").alias("ancestor_id")
    )
    below = facility.join(lin, "ancestor_id").select("user_id", "org_unit_id")
    glob = _global_pairs(
        scope.filter(F.col("scope") == "global").select("user_id"),
        t.org_units.select(F.col("id").alias("org_unit_id")),
        "org_unit_id",
    )
    return below.unionByName(glob)


def scope_rows(rows: DataFrame, visible: DataFrame, user_id: int | None = None) -> DataFrame:
    """Rows of any unit-level DataFrame (with ``org_unit_id``) that users may see,
    paired with ``user_id``: a join with their visible units (optionally one user)."""
    v = visible if user_id is None else visible.filter(F.col("user_id") == user_id)
    return v.join(rows, "org_unit_id")


def user_visible_units(t: Tables) -> DataFrame:
    """(user_id, org_unit_id): everything for global users, the facility's subtree otherwise."""
    return user_visible_units_of(t, user_landing_scope(t))


def user_scoped_overdue_patients(t: Tables) -> DataFrame:
    """The overdue list per permitted user (admin or 'patients' access), limited to visible units."""
    scope = user_landing_scope(t)
    permitted = (
        _users(t)
        .join(user_access_level(t), "user_id")
        .filter(F.coalesce(F.col("is_admin"), F.lit(False)) | (F.col("access_level") == "patients"))
        .select("user_id")
    )
    scope = scope.join(permitted, "user_id", "left_semi")
    visible = user_visible_units_of(t, scope)
    od = overdue_patients(t).select("patient_id", "org_unit_id", "last_visit_date", "last_call_date", "last_call_result")
    in_units = visible.join(od, "org_unit_id")
    no_unit = _global_pairs(
        scope.filter(F.col("scope") == "global").select("user_id"),
        od.filter(F.col("org_unit_id").isNull()),
        "patient_id",
    )
    cols = ["user_id", "patient_id", "org_unit_id", "last_visit_date", "last_call_date", "last_call_result"]
    return in_units.select(*cols).unionByName(no_unit.select(*cols))


def overdue_patients_of_user(t: Tables, user_id: int, intervals: DataFrame | None = None) -> DataFrame:
    """The overdue list that one user may see, without any table of (user, unit) pairs.

    The user's grant is a single row. A facility grant becomes a range of unit
    places, from ``intervals`` (a stored :func:`org_unit_intervals`) or numbered
    anew. Users without access to patient lists, unknown users and those whose
    facility names no unit get no rows.
    """
    own = lambda df: df.where(F.col("user_id") == user_id)
    grant = own(_users(t)).join(own(user_access_level(t)), "user_id").join(own(user_landing_scope(t)), "user_id").first()
    rows = overdue_patients(t).select("patient_id", "org_unit_id", "last_visit_date", "last_call_date", "last_call_result")
    if grant is None or not (grant["is_admin"] or grant["access_level"] == "patients"):
        return rows.where(F.lit(False))
    if grant["scope"] == "global":
        return rows
    units = org_unit_intervals(t) if intervals is None else intervals
    top = units.where(F.col("org_unit_id") == grant["facility_id"]).first()
    if top is None:
        return rows.where(F.lit(False))
    visible = units.where(F.col("place").between(top["first_place"], top["last_place"])).select("org_unit_id")
    return rows.join(visible, "org_unit_id", "left_semi").select(*rows.columns)
