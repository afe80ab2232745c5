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
sc AS (
  WITH s AS (
    WITH s AS (
      WITH c AS (
        SELECT m.user_id,
          CASE WHEN starts_with(t.name, 'tk_facility_view_patients_') THEN substr(t.name, length('tk_facility_view_patients_') + 1)
               WHEN starts_with(t.name, 'tk_facility_view_aggregated_') THEN substr(t.name, length('tk_facility_view_aggregated_') + 1)
               ELSE t.name END AS slug
        FROM team_members m JOIN teams t ON t.id = m.team_id
        WHERE t.name LIKE 'tk_facility_view_%' AND NOT ends_with(t.name, '_ALL')
      )
      SELECT u.id AS user_id, coalesce((SELECT min(c.slug COLLATE "binary") FROM c WHERE c.user_id = u.id), '') AS facility_slug
      FROM app_users u
    ),
    f AS (
      SELECT id, regexp_replace(lower(trim(name)), '\s+', '_', 'g') AS slug FROM org_units WHERE level = 3
    )
    SELECT s.user_id,
      coalesce(CAST((SELECT min(f.id) FROM f WHERE f.slug = s.facility_slug AND s.facility_slug <> '') AS VARCHAR), '') AS facility_id
    FROM s
  ),
  g AS (
    SELECT u.id AS user_id,
      CAST(CASE WHEN u.is_admin OR EXISTS (
        SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
        WHERE m.user_id = u.id AND ends_with(t.name, '_ALL')) THEN 1 ELSE 0 END AS INTEGER) AS is_global
    FROM app_users u
  ),
  sl AS (
    WITH c AS (
      SELECT m.user_id,
        CASE WHEN starts_with(t.name, 'tk_facility_view_patients_') THEN substr(t.name, length('tk_facility_view_patients_') + 1)
             WHEN starts_with(t.name, 'tk_facility_view_aggregated_') THEN substr(t.name, length('tk_facility_view_aggregated_') + 1)
             ELSE t.name END AS slug
      FROM team_members m JOIN teams t ON t.id = m.team_id
      WHERE t.name LIKE 'tk_facility_view_%' AND NOT ends_with(t.name, '_ALL')
    )
    SELECT u.id AS user_id, coalesce((SELECT min(c.slug COLLATE "binary") FROM c WHERE c.user_id = u.id), '') AS facility_slug
    FROM app_users u
  )
  SELECT g.user_id,
    CASE WHEN g.is_global = 0 AND sl.facility_slug <> '' THEN 'facility' ELSE 'global' END AS scope,
    CASE WHEN g.is_global = 0 AND sl.facility_slug <> '' AND s.facility_id <> '' THEN CAST(s.facility_id AS BIGINT) END AS facility_id
  FROM g JOIN sl ON sl.user_id = g.user_id JOIN s ON s.user_id = g.user_id
)
SELECT sc.user_id, o.id AS org_unit_id FROM sc CROSS JOIN org_units o WHERE sc.scope = 'global'
UNION ALL
SELECT sc.user_id, l.org_unit_id FROM sc JOIN lineage l ON l.ancestor_id = sc.facility_id WHERE sc.scope = 'facility'
