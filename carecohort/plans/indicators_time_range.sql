WITH u AS (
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
  alive AS (
    SELECT patient_id, org_unit_id, CAST(date_trunc('month', registration_date) AS DATE) AS rm
    FROM patients WHERE lower(patient_status) <> 'dead'
  ),
  em AS (
    SELECT DISTINCT patient_id, CAST(date_trunc('month', encounter_date) AS DATE) AS mo FROM encounters
  ),
  j AS (
    SELECT s.ref_month, a.org_unit_id, a.patient_id,
      EXISTS (
        SELECT 1 FROM em
        WHERE em.patient_id = a.patient_id
          AND em.mo > s.ref_month - INTERVAL 12 MONTH AND em.mo <= s.ref_month) AS uc
    FROM spine s LEFT JOIN alive a ON a.rm <= s.ref_month
  )
  SELECT ref_month, org_unit_id,
    CAST(CASE WHEN count(patient_id) = 0 THEN 1
              WHEN count(patient_id) - count(*) FILTER (WHERE uc) = 0 THEN NULL
              ELSE count(patient_id) - count(*) FILTER (WHERE uc) END AS BIGINT) AS nb_patients_lost_to_follow_up,
    CAST(count(*) FILTER (WHERE uc) AS BIGINT) AS nb_patients_under_care,
    CAST(count(patient_id) AS BIGINT) AS cumulative_number_of_patients
  FROM j
  GROUP BY ref_month, org_unit_id
)
SELECT * FROM u
WHERE ref_month >= CAST(date_trunc('month', DATE '{as_of}' - INTERVAL 12 MONTH) AS DATE)
