WITH dc AS (
  SELECT patient_id, min(call_date) AS d FROM call_results
  WHERE lower(trim(result_type)) = 'removed_from_overdue_list' AND lower(trim(removed_reason)) = 'died'
  GROUP BY patient_id
)
SELECT p.patient_id,
  CASE WHEN p.patient_status = 'ALIVE' AND dc.d IS NOT NULL THEN 'DEAD' ELSE p.patient_status END AS patient_status,
  CASE WHEN p.patient_status = 'ALIVE' AND dc.d IS NOT NULL THEN coalesce(p.death_date, dc.d) ELSE p.death_date END AS death_date
FROM patients p LEFT JOIN dc ON dc.patient_id = p.patient_id
