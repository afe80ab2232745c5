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
bpv AS (
  SELECT e.patient_id, e.encounter_date AS ts, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
  FROM encounters e JOIN blood_pressures b ON b.encounter_id = e.id
  GROUP BY e.patient_id, e.encounter_date
),
l AS (
  SELECT s.ref_month, bpv.patient_id, max(bpv.ts) AS ts
  FROM spine s JOIN bpv ON CAST(date_trunc('month', bpv.ts) AS DATE) <= s.ref_month
  GROUP BY s.ref_month, bpv.patient_id
)
SELECT l.patient_id, l.ref_month, l.ts AS latest_bp_date, bpv.sys AS systolic_bp, bpv.dia AS diastolic_bp
FROM l JOIN bpv ON bpv.patient_id = l.patient_id AND bpv.ts = l.ts
