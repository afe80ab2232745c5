SELECT u.id AS user_id,
  CAST(CASE WHEN u.is_admin OR EXISTS (
    SELECT 1 FROM team_members m JOIN teams t ON t.id = m.team_id
    WHERE m.user_id = u.id AND ends_with(t.name, '_ALL')) THEN 1 ELSE 0 END AS INTEGER) AS is_global
FROM app_users u
