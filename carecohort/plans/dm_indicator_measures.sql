WITH c AS (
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
  base AS (
    SELECT s.ref_month, p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
    FROM spine s JOIN patients p
      ON p.registration_date <= CAST(s.ref_month AS TIMESTAMP)
     AND (p.death_date IS NULL OR CAST(date_trunc('month', p.death_date) AS DATE) >= s.ref_month)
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
  sg AS (
    SELECT e.patient_id, e.encounter_date AS ts, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
           s.blood_sugar_type AS typ, s.blood_sugar_value AS val
    FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
  ),
  d AS (
    SELECT b.ref_month, b.patient_id, b.org_unit_id FROM base b
    WHERE b.rm + INTERVAL 3 MONTH <= b.ref_month
      AND EXISTS (
        SELECT 1 FROM sg
        WHERE sg.patient_id = b.patient_id AND sg.mo > b.ref_month - INTERVAL 12 MONTH AND sg.mo <= b.ref_month)
  ),
  lst AS (
    SELECT d.ref_month, d.patient_id, max(sg.ts) AS sts
    FROM d JOIN sg ON sg.patient_id = d.patient_id AND sg.mo <= d.ref_month
    GROUP BY d.ref_month, d.patient_id
  ),
  lsv AS (
    SELECT lst.ref_month, lst.patient_id, CAST(date_trunc('month', lst.sts) AS DATE) AS sm,
           arg_max(sg.typ, coalesce(sg.val, -1)) AS typ, max(sg.val) AS val
    FROM lst JOIN sg ON sg.patient_id = lst.patient_id AND sg.ts = lst.sts
    GROUP BY lst.ref_month, lst.patient_id, lst.sts
  ),
  ds AS (
    SELECT d.ref_month, d.org_unit_id, d.patient_id,
      CASE WHEN lsv.sm + INTERVAL 3 MONTH > d.ref_month THEN
        CASE
          WHEN lower(lsv.typ) IN ('rbs', 'random') THEN
            CASE WHEN lsv.val < 140 THEN 'controlled' WHEN lsv.val >= 140 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) IN ('fbs', 'fasting') THEN
            CASE WHEN lsv.val < 126 THEN 'controlled' WHEN lsv.val >= 126 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) = 'hba1c' THEN
            CASE WHEN lsv.val < 7 THEN 'controlled' WHEN lsv.val >= 7 AND lsv.val <= 8.9 THEN 'moderate' WHEN lsv.val >= 9 THEN 'high' END
        END
      END AS status
    FROM d LEFT JOIN lsv ON lsv.ref_month = d.ref_month AND lsv.patient_id = d.patient_id
  ),
  keys AS (SELECT DISTINCT ref_month, org_unit_id FROM base),
  agg AS (
    SELECT ref_month, org_unit_id, count(*) AS n, count(*) FILTER (WHERE status = 'controlled') AS c
    FROM ds GROUP BY ref_month, org_unit_id
  )
  SELECT k.ref_month, k.org_unit_id,
    CAST(coalesce(a.n, 0) AS BIGINT) AS diabetes_patients_under_care,
    CAST(coalesce(a.c, 0) AS BIGINT) AS diabetes_controlled
  FROM keys k LEFT JOIN agg a ON a.ref_month = k.ref_month AND a.org_unit_id IS NOT DISTINCT FROM k.org_unit_id
  UNION ALL
  SELECT s.ref_month, CAST(NULL AS BIGINT), 0, 0 FROM spine s WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.ref_month = s.ref_month)
),
s AS (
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
  base AS (
    SELECT s.ref_month, p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
    FROM spine s JOIN patients p
      ON p.registration_date <= CAST(s.ref_month AS TIMESTAMP)
     AND (p.death_date IS NULL OR CAST(date_trunc('month', p.death_date) AS DATE) >= s.ref_month)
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
  sg AS (
    SELECT e.patient_id, e.encounter_date AS ts, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
           s.blood_sugar_type AS typ, s.blood_sugar_value AS val
    FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
  ),
  d AS (
    SELECT b.ref_month, b.patient_id, b.org_unit_id FROM base b
    WHERE b.rm + INTERVAL 3 MONTH <= b.ref_month
      AND EXISTS (
        SELECT 1 FROM sg
        WHERE sg.patient_id = b.patient_id AND sg.mo > b.ref_month - INTERVAL 12 MONTH AND sg.mo <= b.ref_month)
  ),
  lst AS (
    SELECT d.ref_month, d.patient_id, max(sg.ts) AS sts
    FROM d JOIN sg ON sg.patient_id = d.patient_id AND sg.mo <= d.ref_month
    GROUP BY d.ref_month, d.patient_id
  ),
  lsv AS (
    SELECT lst.ref_month, lst.patient_id, CAST(date_trunc('month', lst.sts) AS DATE) AS sm,
           arg_max(sg.typ, coalesce(sg.val, -1)) AS typ, max(sg.val) AS val
    FROM lst JOIN sg ON sg.patient_id = lst.patient_id AND sg.ts = lst.sts
    GROUP BY lst.ref_month, lst.patient_id, lst.sts
  ),
  ds AS (
    SELECT d.ref_month, d.org_unit_id, d.patient_id,
      CASE WHEN lsv.sm + INTERVAL 3 MONTH > d.ref_month THEN
        CASE
          WHEN lower(lsv.typ) IN ('rbs', 'random') THEN
            CASE WHEN lsv.val < 140 THEN 'controlled' WHEN lsv.val >= 140 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) IN ('fbs', 'fasting') THEN
            CASE WHEN lsv.val < 126 THEN 'controlled' WHEN lsv.val >= 126 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) = 'hba1c' THEN
            CASE WHEN lsv.val < 7 THEN 'controlled' WHEN lsv.val >= 7 AND lsv.val <= 8.9 THEN 'moderate' WHEN lsv.val >= 9 THEN 'high' END
        END
      END AS status
    FROM d LEFT JOIN lsv ON lsv.ref_month = d.ref_month AND lsv.patient_id = d.patient_id
  ),
  keys AS (SELECT DISTINCT ref_month, org_unit_id FROM base),
  agg AS (
    SELECT ref_month, org_unit_id, count(*) AS n,
      count(*) FILTER (WHERE status = 'moderate') AS md, count(*) FILTER (WHERE status = 'high') AS hi
    FROM ds GROUP BY ref_month, org_unit_id
  )
  SELECT k.ref_month, k.org_unit_id,
    CAST(coalesce(a.n, 0) AS BIGINT) AS diabetes_patients_under_care,
    CAST(coalesce(a.md, 0) AS BIGINT) AS uncontrolled_moderate,
    CAST(coalesce(a.hi, 0) AS BIGINT) AS uncontrolled_high
  FROM keys k LEFT JOIN agg a ON a.ref_month = k.ref_month AND a.org_unit_id IS NOT DISTINCT FROM k.org_unit_id
  UNION ALL
  SELECT s.ref_month, CAST(NULL AS BIGINT), 0, 0, 0 FROM spine s WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.ref_month = s.ref_month)
),
m AS (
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
  base AS (
    SELECT s.ref_month, p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
    FROM spine s JOIN patients p
      ON p.registration_date <= CAST(s.ref_month AS TIMESTAMP)
     AND (p.death_date IS NULL OR CAST(date_trunc('month', p.death_date) AS DATE) >= s.ref_month)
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
  sg AS (
    SELECT e.patient_id, e.encounter_date AS ts, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
           s.blood_sugar_type AS typ, s.blood_sugar_value AS val
    FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
  ),
  d AS (
    SELECT b.ref_month, b.patient_id, b.org_unit_id FROM base b
    WHERE b.rm + INTERVAL 3 MONTH <= b.ref_month
      AND EXISTS (
        SELECT 1 FROM sg
        WHERE sg.patient_id = b.patient_id AND sg.mo > b.ref_month - INTERVAL 12 MONTH AND sg.mo <= b.ref_month)
  ),
  lst AS (
    SELECT d.ref_month, d.patient_id, max(sg.ts) AS sts
    FROM d JOIN sg ON sg.patient_id = d.patient_id AND sg.mo <= d.ref_month
    GROUP BY d.ref_month, d.patient_id
  ),
  lsv AS (
    SELECT lst.ref_month, lst.patient_id, CAST(date_trunc('month', lst.sts) AS DATE) AS sm,
           arg_max(sg.typ, coalesce(sg.val, -1)) AS typ, max(sg.val) AS val
    FROM lst JOIN sg ON sg.patient_id = lst.patient_id AND sg.ts = lst.sts
    GROUP BY lst.ref_month, lst.patient_id, lst.sts
  ),
  ds AS (
    SELECT d.ref_month, d.org_unit_id, d.patient_id,
      CASE WHEN lsv.sm + INTERVAL 3 MONTH > d.ref_month THEN
        CASE
          WHEN lower(lsv.typ) IN ('rbs', 'random') THEN
            CASE WHEN lsv.val < 140 THEN 'controlled' WHEN lsv.val >= 140 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) IN ('fbs', 'fasting') THEN
            CASE WHEN lsv.val < 126 THEN 'controlled' WHEN lsv.val >= 126 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) = 'hba1c' THEN
            CASE WHEN lsv.val < 7 THEN 'controlled' WHEN lsv.val >= 7 AND lsv.val <= 8.9 THEN 'moderate' WHEN lsv.val >= 9 THEN 'high' END
        END
      END AS status
    FROM d LEFT JOIN lsv ON lsv.ref_month = d.ref_month AND lsv.patient_id = d.patient_id
  ),
  keys AS (SELECT DISTINCT ref_month, org_unit_id FROM base),
  dd AS (
    SELECT b.ref_month, b.org_unit_id, b.patient_id,
      (SELECT max(enc.mo) FROM enc
       WHERE enc.patient_id = b.patient_id AND (enc.has_sugar OR NOT enc.has_bp) AND enc.mo <= b.ref_month) AS lm
    FROM base b
    WHERE b.rm + INTERVAL 3 MONTH <= b.ref_month
  ),
  agg AS (
    SELECT ref_month, org_unit_id,
      count(*) FILTER (WHERE lm > ref_month - INTERVAL 12 MONTH) AS n,
      count(*) FILTER (WHERE lm > ref_month - INTERVAL 12 MONTH AND lm + INTERVAL 3 MONTH <= ref_month) AS missed
    FROM dd GROUP BY ref_month, org_unit_id
  )
  SELECT k.ref_month, k.org_unit_id,
    CAST(coalesce(a.n, 0) AS BIGINT) AS diabetes_patients_under_care,
    CAST(coalesce(a.missed, 0) AS BIGINT) AS missed_visit
  FROM keys k LEFT JOIN agg a ON a.ref_month = k.ref_month AND a.org_unit_id IS NOT DISTINCT FROM k.org_unit_id
  UNION ALL
  SELECT s.ref_month, CAST(NULL AS BIGINT), 0, 0 FROM spine s WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.ref_month = s.ref_month)
),
b AS (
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
  base AS (
    SELECT s.ref_month, p.patient_id, p.org_unit_id, CAST(date_trunc('month', p.registration_date) AS DATE) AS rm
    FROM spine s JOIN patients p
      ON p.registration_date <= CAST(s.ref_month AS TIMESTAMP)
     AND (p.death_date IS NULL OR CAST(date_trunc('month', p.death_date) AS DATE) >= s.ref_month)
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
  sg AS (
    SELECT e.patient_id, e.encounter_date AS ts, CAST(date_trunc('month', e.encounter_date) AS DATE) AS mo,
           s.blood_sugar_type AS typ, s.blood_sugar_value AS val
    FROM encounters e JOIN blood_sugars s ON s.encounter_id = e.id
  ),
  d AS (
    SELECT b.ref_month, b.patient_id, b.org_unit_id FROM base b
    WHERE b.rm + INTERVAL 3 MONTH <= b.ref_month
      AND EXISTS (
        SELECT 1 FROM sg
        WHERE sg.patient_id = b.patient_id AND sg.mo > b.ref_month - INTERVAL 12 MONTH AND sg.mo <= b.ref_month)
  ),
  lst AS (
    SELECT d.ref_month, d.patient_id, max(sg.ts) AS sts
    FROM d JOIN sg ON sg.patient_id = d.patient_id AND sg.mo <= d.ref_month
    GROUP BY d.ref_month, d.patient_id
  ),
  lsv AS (
    SELECT lst.ref_month, lst.patient_id, CAST(date_trunc('month', lst.sts) AS DATE) AS sm,
           arg_max(sg.typ, coalesce(sg.val, -1)) AS typ, max(sg.val) AS val
    FROM lst JOIN sg ON sg.patient_id = lst.patient_id AND sg.ts = lst.sts
    GROUP BY lst.ref_month, lst.patient_id, lst.sts
  ),
  ds AS (
    SELECT d.ref_month, d.org_unit_id, d.patient_id,
      CASE WHEN lsv.sm + INTERVAL 3 MONTH > d.ref_month THEN
        CASE
          WHEN lower(lsv.typ) IN ('rbs', 'random') THEN
            CASE WHEN lsv.val < 140 THEN 'controlled' WHEN lsv.val >= 140 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) IN ('fbs', 'fasting') THEN
            CASE WHEN lsv.val < 126 THEN 'controlled' WHEN lsv.val >= 126 AND lsv.val <= 199 THEN 'moderate' WHEN lsv.val >= 200 THEN 'high' END
          WHEN lower(lsv.typ) = 'hba1c' THEN
            CASE WHEN lsv.val < 7 THEN 'controlled' WHEN lsv.val >= 7 AND lsv.val <= 8.9 THEN 'moderate' WHEN lsv.val >= 9 THEN 'high' END
        END
      END AS status
    FROM d LEFT JOIN lsv ON lsv.ref_month = d.ref_month AND lsv.patient_id = d.patient_id
  ),
  keys AS (SELECT DISTINCT ref_month, org_unit_id FROM base),
  lb AS (
    SELECT d.ref_month, d.org_unit_id, d.patient_id, max(bpv.ts) AS bts
    FROM d LEFT JOIN bpv ON bpv.patient_id = d.patient_id AND CAST(date_trunc('month', bpv.ts) AS DATE) <= d.ref_month
    GROUP BY d.ref_month, d.org_unit_id, d.patient_id
  ),
  x AS (
    SELECT lb.ref_month, lb.org_unit_id, CAST(date_trunc('month', lb.bts) AS DATE) AS bm, bpv.sys, bpv.dia
    FROM lb LEFT JOIN bpv ON bpv.patient_id = lb.patient_id AND bpv.ts = lb.bts
  ),
  agg AS (
    SELECT ref_month, org_unit_id, count(*) AS n,
      count(*) FILTER (WHERE bm + INTERVAL 3 MONTH > ref_month AND sys < 140 AND dia < 90) AS c140,
      count(*) FILTER (WHERE bm + INTERVAL 3 MONTH > ref_month AND sys < 130 AND dia < 80) AS c130
    FROM x GROUP BY ref_month, org_unit_id
  )
  SELECT k.ref_month, k.org_unit_id,
    CAST(coalesce(a.n, 0) AS BIGINT) AS dm_patients_under_care,
    CAST(coalesce(a.c140, 0) AS BIGINT) AS bp_controlled_140_90,
    CAST(coalesce(a.c130, 0) AS BIGINT) AS bp_controlled_130_80
  FROM keys k LEFT JOIN agg a ON a.ref_month = k.ref_month AND a.org_unit_id IS NOT DISTINCT FROM k.org_unit_id
  UNION ALL
  SELECT s.ref_month, CAST(NULL AS BIGINT), 0, 0, 0 FROM spine s WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.ref_month = s.ref_month)
)
SELECT c.ref_month, c.org_unit_id, c.diabetes_patients_under_care, c.diabetes_controlled,
  s.uncontrolled_moderate, s.uncontrolled_high, m.diabetes_patients_under_care AS missed_denominator, m.missed_visit,
  b.bp_controlled_140_90, b.bp_controlled_130_80
FROM c
JOIN s ON s.ref_month = c.ref_month AND s.org_unit_id IS NOT DISTINCT FROM c.org_unit_id
JOIN m ON m.ref_month = c.ref_month AND m.org_unit_id IS NOT DISTINCT FROM c.org_unit_id
JOIN b ON b.ref_month = c.ref_month AND b.org_unit_id IS NOT DISTINCT FROM c.org_unit_id
