WITH RECURSIVE walk AS (
  SELECT id AS org_unit_id, id AS ancestor_id, [id] AS path FROM org_units
  UNION ALL
  SELECT w.org_unit_id, p.id, list_append(w.path, p.id)
  FROM walk w
  JOIN org_units u ON u.id = w.ancestor_id
  JOIN org_units p ON p.id = u.parent_id
  WHERE NOT list_contains(w.path, p.id)
),
lineage AS (
  SELECT DISTINCT w.org_unit_id, w.ancestor_id, a.level AS ancestor_level, a.name AS ancestor_name
  FROM walk w JOIN org_units a ON a.id = w.ancestor_id
),
v AS (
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
      SELECT s.ref_month, p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
      FROM spine s JOIN patients p
        ON lower(p.patient_status) <> 'dead'
       AND CAST(date_trunc('month', p.registration_date) AS DATE) <= s.ref_month
    ),
    enc AS (
      SELECT e.id, e.patient_id, e.encounter_date AS ts, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
        EXISTS (SELECT 1 FROM blood_pressures b WHERE b.encounter_id = e.id) AS has_bp,
        EXISTS (SELECT 1 FROM blood_sugars g WHERE g.encounter_id = e.id) AS has_sugar
      FROM encounters e
    ),
    bpv AS (
      SELECT e.patient_id, e.encounter_date AS ts, max(b.systolic_bp) AS sys, max(b.diastolic_bp) AS dia
      FROM encounters e JOIN blood_pressures b ON b.encounter_id = e.id
      GROUP BY e.patient_id, e.encounter_date
    ),
    lb AS (
      SELECT pm.ref_month, pm.patient_id, max(bpv.ts) AS bts
      FROM pm JOIN bpv ON bpv.patient_id = pm.patient_id AND CAST(date_trunc('month', bpv.ts) AS DATE) <= pm.ref_month
      GROUP BY pm.ref_month, pm.patient_id
    ),
    lh AS (
      SELECT pm.ref_month, pm.patient_id, max(enc.mo) AS hm
      FROM pm JOIN enc ON enc.patient_id = pm.patient_id AND (enc.has_bp OR NOT enc.has_sugar) AND enc.mo <= pm.ref_month
      GROUP BY pm.ref_month, pm.patient_id
    ),
    x AS (
      SELECT pm.ref_month, pm.org_unit_id,
        CAST(date_trunc('month', lb.bts) AS DATE) AS bm, bpv.sys, bpv.dia, lh.hm,
        pm.rm + INTERVAL 3 MONTH > pm.ref_month AS is_new
      FROM pm
      LEFT JOIN lb ON lb.ref_month = pm.ref_month AND lb.patient_id = pm.patient_id
      LEFT JOIN bpv ON bpv.patient_id = lb.patient_id AND bpv.ts = lb.bts
      LEFT JOIN lh ON lh.ref_month = pm.ref_month AND lh.patient_id = pm.patient_id
    )
    SELECT ref_month, org_unit_id,
      CAST(count(*) AS BIGINT) AS total_number_of_patients,
      CAST(count(*) FILTER (WHERE bm + INTERVAL 12 MONTH > ref_month) AS BIGINT) AS nb_patients_under_care,
      CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS nb_patients_newly_registered,
      CAST(count(*) FILTER (WHERE bm + INTERVAL 12 MONTH > ref_month AND NOT is_new) AS BIGINT) AS nb_patients_under_care_registered_before_the_past_3_months,
      CAST(count(*) FILTER (WHERE bm IS NULL OR bm + INTERVAL 12 MONTH <= ref_month) AS BIGINT) AS nb_patients_lost_to_follow_up,
      CAST(count(*) FILTER (WHERE hm + INTERVAL 12 MONTH > ref_month AND NOT is_new AND hm + INTERVAL 3 MONTH <= ref_month) AS BIGINT) AS nb_patients_no_visit,
      CAST(count(*) FILTER (WHERE hm + INTERVAL 12 MONTH > ref_month AND NOT is_new) AS BIGINT) AS nb_patients_under_care_registered_before_3m_incl_visits,
      CAST(count(*) FILTER (WHERE bm + INTERVAL 3 MONTH > ref_month AND NOT is_new AND (sys >= 140 OR dia >= 90)) AS BIGINT) AS nb_patients_uncontrolled,
      CAST(count(*) FILTER (WHERE bm + INTERVAL 3 MONTH > ref_month AND NOT is_new AND sys < 140 AND dia < 90) AS BIGINT) AS nb_patients_controlled,
      CAST(count(*) FILTER (WHERE bm + INTERVAL 3 MONTH > ref_month AND NOT is_new AND (sys IS NULL OR dia IS NULL)) AS BIGINT) AS nb_patients_visit_no_bp
    FROM x
    GROUP BY ref_month, org_unit_id
    UNION ALL
    SELECT s.ref_month, CAST(NULL AS BIGINT), 1, 0, 0, 0, 1, 0, 0, 0, 0, 0
    FROM spine s
    WHERE NOT EXISTS (SELECT 1 FROM pm WHERE pm.ref_month = s.ref_month)
),
r AS (
  SELECT v.ref_month, l.ancestor_id,
    CAST(sum(v.total_number_of_patients) AS BIGINT) AS total_number_of_patients,
    CAST(sum(v.nb_patients_under_care) AS BIGINT) AS nb_patients_under_care,
    CAST(sum(v.nb_patients_newly_registered) AS BIGINT) AS nb_patients_newly_registered,
    CAST(sum(v.nb_patients_under_care_registered_before_the_past_3_months) AS BIGINT) AS nb_patients_under_care_registered_before_the_past_3_months,
    CAST(sum(v.nb_patients_lost_to_follow_up) AS BIGINT) AS nb_patients_lost_to_follow_up,
    CAST(sum(v.nb_patients_no_visit) AS BIGINT) AS nb_patients_no_visit,
    CAST(sum(v.nb_patients_under_care_registered_before_3m_incl_visits) AS BIGINT) AS nb_patients_under_care_registered_before_3m_incl_visits,
    CAST(sum(v.nb_patients_uncontrolled) AS BIGINT) AS nb_patients_uncontrolled,
    CAST(sum(v.nb_patients_controlled) AS BIGINT) AS nb_patients_controlled,
    CAST(sum(v.nb_patients_visit_no_bp) AS BIGINT) AS nb_patients_visit_no_bp,
    0 AS _z
  FROM v JOIN lineage l ON l.org_unit_id = v.org_unit_id
  GROUP BY v.ref_month, l.ancestor_id
)
SELECT ref_month, ancestor_id,
  total_number_of_patients,
  nb_patients_under_care,
  nb_patients_newly_registered,
  nb_patients_under_care_registered_before_the_past_3_months,
  nb_patients_lost_to_follow_up,
  nb_patients_no_visit,
  nb_patients_under_care_registered_before_3m_incl_visits,
  nb_patients_uncontrolled,
  nb_patients_controlled,
  nb_patients_visit_no_bp,
  CASE WHEN nb_patients_under_care_registered_before_the_past_3_months <> 0
       THEN 100.0 * nb_patients_controlled / nb_patients_under_care_registered_before_the_past_3_months END AS controlled_pct
FROM r
