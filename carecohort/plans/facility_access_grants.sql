WITH g AS (
  SELECT u.id AS user_id, coalesce(u.is_admin, false) AS is_admin, t.name,
    starts_with(t.name, 'tk_facility_view_patients_') AS lists,
    regexp_extract(t.name, '^tk_facility_view_(patients|aggregated)_(.+)$', 2) AS slug
  FROM app_users u JOIN team_members m ON m.user_id = u.id JOIN teams t ON t.id = m.team_id
),
f AS (
  SELECT regexp_replace(lower(trim(name)), '\s+', '_', 'g') AS slug, min(id) AS facility_id
  FROM org_units WHERE level = 3 GROUP BY 1
),
r AS (
  SELECT user_id, NULL AS facility_id, is_admin OR lists AS lists FROM g WHERE ends_with(name, '_ALL')
  UNION ALL
  SELECT user_id, f.facility_id, is_admin OR lists FROM g JOIN f ON f.slug = g.slug AND g.slug <> '' WHERE NOT ends_with(name, '_ALL')
  UNION ALL
  SELECT id, NULL, true FROM app_users WHERE is_admin
)
SELECT user_id, facility_id, bool_or(lists) AS patient_lists FROM r GROUP BY user_id, facility_id
