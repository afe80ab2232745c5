SELECT name, CAST(count(*) AS BIGINT) AS units, min(id) AS min_id, list_sort(list_distinct(list(level))) AS levels
FROM org_units
GROUP BY name
HAVING count(*) >= 2
