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
o AS (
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
  pm AS (
    SELECT s.ref_month, p.patient_id, p.org_unit_id
    FROM spine s JOIN patients p
      ON p.patient_status = 'ALIVE' AND p.death_date IS NULL
     AND p.registration_date <= CAST(s.ref_month - INTERVAL 3 MONTH AS TIMESTAMP)
     AND length(regexp_replace(coalesce(p.phone_number, ''), '[^0-9]', '', 'g')) >= 8
  ),
  x AS (
    SELECT pm.ref_month, pm.org_unit_id, pm.patient_id,
      (SELECT max(sv.scheduled_date) FROM scheduled_visits sv
        WHERE sv.patient_id = pm.patient_id AND sv.scheduled_date < pm.ref_month) AS s
    FROM pm
    WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.patient_id = pm.patient_id
                    AND e.encounter_date >= CAST(pm.ref_month - INTERVAL 12 MONTH AS TIMESTAMP)
                    AND e.encounter_date < CAST(pm.ref_month AS TIMESTAMP))
      AND NOT EXISTS (SELECT 1 FROM call_results c WHERE c.patient_id = pm.patient_id
                    AND c.call_date < pm.ref_month AND lower(c.result_type) = 'removed_from_overdue_list')
  )
  SELECT ref_month, org_unit_id, CAST(count(*) AS BIGINT) AS overdue_on_first
  FROM x
  WHERE s IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM encounters e WHERE e.patient_id = x.patient_id
                      AND e.encounter_date >= CAST(x.s AS TIMESTAMP) AND e.encounter_date < CAST(x.ref_month AS TIMESTAMP))
  GROUP BY ref_month, org_unit_id
),
c AS (
  WITH fc AS (
    SELECT c.patient_id, CAST(date_trunc('month', c.call_date) AS DATE) AS call_month, c.result_type, c.removed_reason
    FROM call_results c
    WHERE c.call_date = (
      SELECT min(c2.call_date) FROM call_results c2
      WHERE c2.patient_id = c.patient_id AND date_trunc('month', c2.call_date) = date_trunc('month', c.call_date))
  )
  SELECT fc.call_month AS ref_month, p.org_unit_id, CAST(count(*) AS BIGINT) AS overdue_patients_called
  FROM fc JOIN patients p ON p.patient_id = fc.patient_id AND p.patient_status = 'ALIVE'
  WHERE NOT (lower(fc.result_type) = 'removed_from_overdue_list' AND lower(fc.removed_reason) = 'died')
  GROUP BY fc.call_month, p.org_unit_id
),
r AS (
  WITH fc AS (
    SELECT c.patient_id, CAST(date_trunc('month', c.call_date) AS DATE) AS call_month, c.call_date
    FROM call_results c
    WHERE c.call_date = (
      SELECT min(c2.call_date) FROM call_results c2
      WHERE c2.patient_id = c.patient_id AND date_trunc('month', c2.call_date) = date_trunc('month', c.call_date))
  ),
  back AS (
    SELECT DISTINCT fc.patient_id, fc.call_month
    FROM fc JOIN encounters e ON e.patient_id = fc.patient_id
     AND e.encounter_date >= CAST(fc.call_date AS TIMESTAMP)
     AND e.encounter_date <= CAST(fc.call_date + INTERVAL 15 DAY AS TIMESTAMP)
  )
  SELECT back.call_month AS ref_month, p.org_unit_id, CAST(count(*) AS BIGINT) AS overdue_returned_to_care
  FROM back JOIN patients p ON p.patient_id = back.patient_id AND p.patient_status = 'ALIVE'
  GROUP BY back.call_month, p.org_unit_id
),
v AS (
  SELECT ref_month, org_unit_id, overdue_on_first AS a, 0 AS b, 0 AS c FROM o
  UNION ALL SELECT ref_month, org_unit_id, 0, overdue_patients_called, 0 FROM c
  UNION ALL SELECT ref_month, org_unit_id, 0, 0, overdue_returned_to_care FROM r
),
g AS (
  SELECT v.ref_month, l.ancestor_id, sum(v.a) AS a, sum(v.b) AS b, sum(v.c) AS c
  FROM v JOIN lineage l ON l.org_unit_id = v.org_unit_id
  GROUP BY v.ref_month, l.ancestor_id
)
SELECT ref_month, ancestor_id,
  CAST(a AS BIGINT) AS overdue_on_first, CAST(b AS BIGINT) AS overdue_patients_called,
  CAST(c AS BIGINT) AS overdue_returned_to_care,
  CASE WHEN b <> 0 THEN 100.0 * c / b END AS return_pct
FROM g
