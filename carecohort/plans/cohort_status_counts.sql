WITH d AS (
  WITH p AS (
    SELECT patient_id, org_unit_id, CAST(date_trunc('quarter', registration_date) AS DATE) AS rq,
           CAST(date_trunc('quarter', registration_date) + INTERVAL 6 MONTH AS TIMESTAMP) AS v
    FROM patients
  ),
  le AS (
    SELECT p.patient_id, e.id, e.encounter_date,
      row_number() OVER (PARTITION BY p.patient_id ORDER BY e.encounter_date DESC, e.id DESC) AS rn
    FROM p JOIN encounters e ON e.patient_id = p.patient_id AND e.encounter_date < p.v
  ),
  l AS (
    SELECT le.patient_id, le.encounter_date, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
    FROM le LEFT JOIN blood_pressures b ON b.encounter_id = le.id
    WHERE le.rn = 1
    GROUP BY le.patient_id, le.encounter_date
  )
  SELECT p.patient_id, p.org_unit_id, p.rq AS registration_quarter,
    CASE WHEN l.encounter_date IS NULL OR p.v > l.encounter_date + INTERVAL 3 MONTH THEN 'missed visit'
         WHEN l.dia < 90 AND l.sys < 140 THEN 'controlled'
         ELSE 'uncontrolled' END AS status_at_end_of_interval
  FROM p LEFT JOIN l ON l.patient_id = p.patient_id
)
SELECT registration_quarter, org_unit_id,
  CAST(count(*) AS BIGINT) AS cohort_size,
  CAST(count(*) FILTER (WHERE status_at_end_of_interval = 'controlled') AS BIGINT) AS controlled,
  CAST(count(*) FILTER (WHERE status_at_end_of_interval = 'uncontrolled') AS BIGINT) AS uncontrolled,
  CAST(count(*) FILTER (WHERE status_at_end_of_interval = 'missed visit') AS BIGINT) AS missed_visit
FROM d
GROUP BY registration_quarter, org_unit_id
