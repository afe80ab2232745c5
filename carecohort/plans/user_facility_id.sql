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
