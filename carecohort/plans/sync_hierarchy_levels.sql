WITH configured(level, display_name, var_name) AS (
  VALUES (1, 'Region', 'region'), (2, 'District', 'district'), (3, 'Facility', 'facility'),
    (4, 'Sub-Facility', 'sub_facility'), (5, 'Village', 'village'), (6, 'Level 6', 'level_6')
)
SELECT CAST(level AS BIGINT) AS level, display_name, var_name FROM configured
UNION ALL
SELECT level, display_name, var_name FROM hierarchy_levels WHERE level > 6
