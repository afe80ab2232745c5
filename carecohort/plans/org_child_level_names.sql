WITH levels(level, display_name) AS (
  VALUES (1, 'Region'), (2, 'District'), (3, 'Facility'), (4, 'Sub-Facility'), (5, 'Village'),
         (6, 'Level 6'), (7, 'Level 7'), (8, 'Level 8'), (9, 'Level 9'), (10, 'Level 10')
)
SELECT o.id AS org_unit_id,
  CASE WHEN o.level + 1 > 4 THEN 'Sub-unit' ELSE coalesce(l.display_name, 'Sub-unit') END AS child_level_name
FROM org_units o LEFT JOIN levels l ON l.level = o.level + 1
