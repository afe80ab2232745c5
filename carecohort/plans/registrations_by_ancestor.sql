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
v AS (
    WITH spine AS (
      SELECT CAST(g.m AS DATE) AS ref_month
      FROM (
        SELECT unnest(generate_series(b.s, b.e, INTERVAL 1 MONTH)) AS m
        FROM (
          SELECT CAST(date_trunc('month', min(registration_date)) AS DATE) AS s,
                 CAST(date_trunc('month', DATE '{as_of}') AS DATE) AS e
          FROM patients
        ) b
        WHERE b.s <= b.e
      ) g
    ),
    qual AS (
      SELECT p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
      FROM patients p
      WHERE lower(p.patient_status) <> 'dead'
        AND EXISTS (
          SELECT 1 FROM encounters e JOIN blood_pressures b ON b.encounter_id = e.id
          WHERE e.patient_id = p.patient_id)
    ),
    j AS (
      SELECT s.ref_month, q.org_unit_id, q.patient_id, q.rm
      FROM spine s LEFT JOIN qual q ON q.rm <= s.ref_month
    )
    SELECT ref_month, org_unit_id,
      CAST(CASE WHEN count(patient_id) = 0 THEN NULL ELSE count(patient_id) END AS BIGINT) AS cumulative_number_of_patients,
      CAST(sum(CASE WHEN rm = ref_month THEN 1 END) AS BIGINT) AS nb_new_patients
    FROM j
    GROUP BY ref_month, org_unit_id
)
SELECT v.ref_month, l.ancestor_id,
  CAST(sum(v.cumulative_number_of_patients) AS BIGINT) AS cumulative_number_of_patients,
  CAST(sum(v.nb_new_patients) AS BIGINT) AS nb_new_patients
FROM v JOIN lineage l ON l.org_unit_id = v.org_unit_id
GROUP BY v.ref_month, l.ancestor_id
