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
  SELECT s.ref_month, p.patient_id, p.org_unit_id, p.patient_status
  FROM spine s JOIN patients p ON CAST(date_trunc('month', p.registration_date) AS DATE) <= s.ref_month
),
f AS (
  SELECT e.patient_id, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
    EXISTS (SELECT 1 FROM blood_pressures b WHERE b.encounter_id = e.id) AS has_bp,
    EXISTS (SELECT 1 FROM blood_sugars s WHERE s.encounter_id = e.id) AS has_sugar
  FROM encounters e
),
v AS (
  SELECT pm.patient_id, pm.ref_month, max(f.mo) AS lv,
    max(f.mo) FILTER (WHERE f.has_bp OR NOT f.has_sugar) AS lh,
    max(f.mo) FILTER (WHERE f.has_sugar OR NOT f.has_bp) AS ld
  FROM pm JOIN f ON f.patient_id = pm.patient_id AND f.mo <= pm.ref_month
  GROUP BY pm.patient_id, pm.ref_month
),
bpv AS (
  SELECT e.patient_id, e.encounter_date AS ts, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
  FROM encounters e JOIN blood_pressures b ON b.encounter_id = e.id
  GROUP BY e.patient_id, e.encounter_date
),
lb AS (
  SELECT pm.patient_id, pm.ref_month, max(bpv.ts) AS ts
  FROM pm JOIN bpv ON bpv.patient_id = pm.patient_id AND CAST(date_trunc('month', bpv.ts) AS DATE) <= pm.ref_month
  GROUP BY pm.patient_id, pm.ref_month
),
sg AS (
  SELECT e.patient_id, e.encounter_date AS ts, arg_max(s.blood_sugar_type, coalesce(s.blood_sugar_value, -1)) AS typ,
    max(s.blood_sugar_value) AS val
  FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
  GROUP BY e.patient_id, e.encounter_date
),
ls AS (
  SELECT pm.patient_id, pm.ref_month, max(sg.ts) AS ts
  FROM pm JOIN sg ON sg.patient_id = pm.patient_id AND CAST(date_trunc('month', sg.ts) AS DATE) <= pm.ref_month
  GROUP BY pm.patient_id, pm.ref_month
)
SELECT pm.patient_id, pm.ref_month, pm.org_unit_id, pm.patient_status,
  v.lv AS last_visit_month, v.lh AS last_htn_month, v.ld AS last_dm_month,
  CAST(date_trunc('month', lb.ts) AS DATE) AS last_bp_month, bpv.sys AS systolic_bp, bpv.dia AS diastolic_bp,
  CAST(date_trunc('month', ls.ts) AS DATE) AS last_sugar_month, sg.typ AS blood_sugar_type, sg.val AS blood_sugar_value
FROM pm
LEFT JOIN v ON v.patient_id = pm.patient_id AND v.ref_month = pm.ref_month
LEFT JOIN lb ON lb.patient_id = pm.patient_id AND lb.ref_month = pm.ref_month
LEFT JOIN bpv ON bpv.patient_id = lb.patient_id AND bpv.ts = lb.ts
LEFT JOIN ls ON ls.patient_id = pm.patient_id AND ls.ref_month = pm.ref_month
LEFT JOIN sg ON sg.patient_id = ls.patient_id AND sg.ts = ls.ts
