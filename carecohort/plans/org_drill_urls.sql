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
),
levels(level, var_name) AS (
  VALUES (1, 'region'), (2, 'district'), (3, 'facility'), (4, 'sub_facility'), (5, 'village'),
         (6, 'level_6'), (7, 'level_7'), (8, 'level_8'), (9, 'level_9'), (10, 'level_10')
),
u AS (
  SELECT l.org_unit_id,
    '/d/drilldown?' || string_agg('var-' || v.var_name || '=' || CAST(l.ancestor_id AS VARCHAR), '&' ORDER BY l.ancestor_level, l.ancestor_id) AS drill_url
  FROM lineage l JOIN levels v ON v.level = l.ancestor_level
  GROUP BY l.org_unit_id
)
SELECT o.id AS org_unit_id, u.drill_url FROM org_units o LEFT JOIN u ON u.org_unit_id = o.id
