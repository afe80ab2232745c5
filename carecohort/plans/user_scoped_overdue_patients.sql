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
),
al AS (
  SELECT u.id AS user_id,
    CASE WHEN EXISTS (SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
                      WHERE m.user_id = u.id AND starts_with(t.name, 'tk_facility_view_patients_')) THEN 'patients'
         WHEN EXISTS (SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
                      WHERE m.user_id = u.id AND starts_with(t.name, 'tk_facility_view_aggregated_')) THEN 'aggregated'
         ELSE 'none' END AS access_level
  FROM app_users u
),
od AS (
  WITH lv AS (
    SELECT patient_id, max(encounter_date) AS last_visit_date FROM encounters GROUP BY patient_id
  ),
  lvbp AS (
    SELECT lv.patient_id, lv.last_visit_date, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
    FROM lv
    JOIN encounters e ON e.patient_id = lv.patient_id AND e.encounter_date = lv.last_visit_date
    LEFT JOIN blood_pressures b ON b.encounter_id = e.id
    GROUP BY lv.patient_id, lv.last_visit_date
  ),
  lc AS (
    SELECT c.patient_id, c.call_date, c.result_type, c.removed_reason
    FROM call_results c
    WHERE c.call_date = (SELECT max(c2.call_date) FROM call_results c2 WHERE c2.patient_id = c.patient_id)
  ),
  j AS (
    SELECT p.patient_id, p.patient_name, p.registration_date, p.birth_date, p.gender, p.phone_number, p.org_unit_id,
      v.last_visit_date, v.dia, v.sys,
      CASE WHEN lc.call_date IS NOT NULL AND (v.last_visit_date IS NULL OR CAST(lc.call_date AS TIMESTAMP) > v.last_visit_date)
           THEN 1 ELSE 0 END AS att,
      lc.call_date, lc.result_type, lc.removed_reason
    FROM patients p
    LEFT JOIN lvbp v ON v.patient_id = p.patient_id
    LEFT JOIN lc ON lc.patient_id = p.patient_id
  )
  SELECT patient_id, patient_name, registration_date, birth_date, gender, phone_number, org_unit_id,
    last_visit_date, dia AS last_bp_diastolic, sys AS last_bp_systolic,
    CASE WHEN att = 1 THEN CAST(call_date AS TIMESTAMP) END AS last_call_date,
    CASE WHEN att = 1 THEN result_type END AS last_call_result,
    CASE WHEN att = 1 THEN removed_reason END AS removed_reason
  FROM j
  WHERE NOT (att = 1 AND coalesce(lower(result_type) = 'removed_from_overdue_list', false))
),
pu AS (
  SELECT sc.user_id, sc.scope, sc.facility_id FROM sc
  JOIN app_users u ON u.id = sc.user_id JOIN al ON al.user_id = sc.user_id
  WHERE u.is_admin OR al.access_level = 'patients'
),
vis AS (
  SELECT pu.user_id, o.id AS org_unit_id FROM pu CROSS JOIN org_units o WHERE pu.scope = 'global'
  UNION ALL
  SELECT pu.user_id, l.org_unit_id FROM pu JOIN lineage l ON l.ancestor_id = pu.facility_id WHERE pu.scope = 'facility'
)
SELECT vis.user_id, od.patient_id, od.org_unit_id, od.last_visit_date, od.last_call_date, od.last_call_result
FROM vis JOIN od ON od.org_unit_id = vis.org_unit_id
UNION ALL
SELECT pu.user_id, od.patient_id, od.org_unit_id, od.last_visit_date, od.last_call_date, od.last_call_result
FROM pu CROSS JOIN od WHERE pu.scope = 'global' AND od.org_unit_id IS NULL
