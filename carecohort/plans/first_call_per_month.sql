SELECT c.patient_id, CAST(date_trunc('month', c.call_date) AS DATE) AS call_month, c.call_date, c.result_type, c.removed_reason
FROM call_results c
WHERE c.call_date = (
  SELECT min(c2.call_date) FROM call_results c2
  WHERE c2.patient_id = c.patient_id AND date_trunc('month', c2.call_date) = date_trunc('month', c.call_date))
