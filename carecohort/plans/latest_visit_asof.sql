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
f AS (
  SELECT e.patient_id, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
    EXISTS (SELECT 1 FROM blood_pressures b WHERE b.encounter_id = e.id) AS has_bp,
    EXISTS (SELECT 1 FROM blood_sugars s WHERE s.encounter_id = e.id) AS has_sugar
  FROM encounters e
)
SELECT f.patient_id, s.ref_month,
  max(f.mo) AS last_visit_month,
  max(f.mo) FILTER (WHERE f.has_bp OR NOT f.has_sugar) AS last_htn_month,
  max(f.mo) FILTER (WHERE f.has_sugar OR NOT f.has_bp) AS last_dm_month
FROM spine s JOIN f ON f.mo <= s.ref_month
GROUP BY f.patient_id, s.ref_month
