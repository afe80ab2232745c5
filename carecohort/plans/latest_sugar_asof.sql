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
sg AS (
  SELECT e.patient_id, e.encounter_date AS ts, s.blood_sugar_type AS typ, s.blood_sugar_value AS val
  FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
),
l AS (
  SELECT s.ref_month, sg.patient_id, max(sg.ts) AS ts
  FROM spine s JOIN sg ON CAST(date_trunc('month', sg.ts) AS DATE) <= s.ref_month
  GROUP BY s.ref_month, sg.patient_id
)
SELECT l.patient_id, l.ref_month, l.ts AS latest_sugar_date, arg_max(sg.typ, coalesce(sg.val, -1)) AS blood_sugar_type, max(sg.val) AS blood_sugar_value
FROM l JOIN sg ON sg.patient_id = l.patient_id AND sg.ts = l.ts
GROUP BY l.patient_id, l.ref_month, l.ts
