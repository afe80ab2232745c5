WITH due AS (
  SELECT patient_id, max(scheduled_date) AS s FROM scheduled_visits WHERE scheduled_date < DATE '{as_of}' GROUP BY patient_id
),
missed AS (
  SELECT patient_id, s FROM due
  WHERE NOT EXISTS (
    SELECT 1 FROM encounters e
    WHERE e.patient_id = due.patient_id AND e.encounter_date >= due.s AND e.encounter_date < DATE '{as_of}')
)
SELECT o.*, m.s AS missed_visit_date, CAST(DATE '{as_of}' - m.s AS INTEGER) AS days_overdue
FROM (
WITH lv AS (
  SELECT patient_id, max(encounter_date) AS last_visit_date FROM encounters GROUP BY patient_id
),
lvbp AS (
  SELECT lv.patient_id, lv.last_visit_date, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
  FROM lv
  JOIN encounters e ON e.patient_id = lv.patient_id AND e.encounter_date = lv.last_visit_date
  LEFT JOIN blood_pressures b ON b.encounter_id = e.id
  GROUP BY lv.patient_id, lv.last_visit_date
),
lc AS (
  SELECT c.patient_id, c.call_date, c.result_type, c.removed_reason
  FROM call_results c
  WHERE c.call_date = (SELECT max(c2.call_date) FROM call_results c2 WHERE c2.patient_id = c.patient_id)
),
j AS (
  SELECT p.patient_id, p.patient_name, p.registration_date, p.birth_date, p.gender, p.phone_number, p.org_unit_id,
    v.last_visit_date, v.dia, v.sys,
    CASE WHEN lc.call_date IS NOT NULL AND (v.last_visit_date IS NULL OR CAST(lc.call_date AS TIMESTAMP) > v.last_visit_date)
         THEN 1 ELSE 0 END AS att,
    lc.call_date, lc.result_type, lc.removed_reason
  FROM patients p
  LEFT JOIN lvbp v ON v.patient_id = p.patient_id
  LEFT JOIN lc ON lc.patient_id = p.patient_id
)
SELECT patient_id, patient_name, registration_date, birth_date, gender, phone_number, org_unit_id,
  last_visit_date, dia AS last_bp_diastolic, sys AS last_bp_systolic,
  CASE WHEN att = 1 THEN CAST(call_date AS TIMESTAMP) END AS last_call_date,
  CASE WHEN att = 1 THEN result_type END AS last_call_result,
  CASE WHEN att = 1 THEN removed_reason END AS removed_reason
FROM j
WHERE NOT (att = 1 AND coalesce(lower(result_type) = 'removed_from_overdue_list', false))
) o
LEFT JOIN missed m ON m.patient_id = o.patient_id
