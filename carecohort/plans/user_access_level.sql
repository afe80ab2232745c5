SELECT u.id AS user_id,
  CASE WHEN EXISTS (SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
                    WHERE m.user_id = u.id AND starts_with(t.name, 'tk_facility_view_patients_')) THEN 'patients'
       WHEN EXISTS (SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
                    WHERE m.user_id = u.id AND starts_with(t.name, 'tk_facility_view_aggregated_')) THEN 'aggregated'
       ELSE 'none' END AS access_level
FROM app_users u
