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
)
SELECT v.patient_id, s.ref_month, max(v.scheduled_date) AS latest_scheduled_date
FROM spine s JOIN scheduled_visits v ON v.scheduled_date < s.ref_month
GROUP BY v.patient_id, s.ref_month
