WITH RECURSIVE walk AS (
  SELECT id AS org_unit_id, id AS ancestor_id, [id] AS path FROM org_units
  UNION ALL
  SELECT w.org_unit_id, p.id, list_append(w.path, p.id)
  FROM walk w
  JOIN org_units u ON u.id = w.ancestor_id
  JOIN org_units p ON p.id = u.parent_id
  WHERE NOT list_contains(w.path, p.id)
),
lineage AS (
  SELECT DISTINCT w.org_unit_id, w.ancestor_id, a.level AS ancestor_level, a.name AS ancestor_name
  FROM walk w JOIN org_units a ON a.id = w.ancestor_id
)
SELECT org_unit_id,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 1) AS level_1_name,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 2) AS level_2_name,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 3) AS level_3_name,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 4) AS level_4_name,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 5) AS level_5_name,
  arg_min(ancestor_name, ancestor_id) FILTER (WHERE ancestor_level = 6) AS level_6_name
FROM lineage
GROUP BY org_unit_id
