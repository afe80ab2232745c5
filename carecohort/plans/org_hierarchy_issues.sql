WITH RECURSIVE walk AS (
  SELECT id AS org_unit_id, id AS ancestor_id, [id] AS path, false AS closed FROM org_units
  UNION ALL
  SELECT w.org_unit_id, p.id, list_append(w.path, p.id), list_contains(w.path, p.id)
  FROM walk w
  JOIN org_units u ON u.id = w.ancestor_id
  JOIN org_units p ON p.id = u.parent_id
  WHERE NOT w.closed
)
SELECT DISTINCT org_unit_id, 'cycle' AS issue FROM walk WHERE closed AND ancestor_id = org_unit_id
UNION
SELECT o.id, 'no_root' FROM org_units o
WHERE NOT EXISTS (
  SELECT 1 FROM walk w JOIN org_units a ON a.id = w.ancestor_id
  WHERE w.org_unit_id = o.id AND a.parent_id IS NULL)
UNION
SELECT c.id, 'level_not_below_parent' FROM org_units c JOIN org_units p ON p.id = c.parent_id WHERE p.level >= c.level
UNION
SELECT c.id, 'missing_parent' FROM org_units c
WHERE c.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM org_units p WHERE p.id = c.parent_id)
