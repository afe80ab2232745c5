WITH r AS (
  SELECT row_no, desa, tanggal, CASE WHEN regexp_full_match(regexp_replace(trim(no_mr), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(no_mr), '\.0$', '') AS BIGINT) END AS patient_id FROM visit_lists
),
d AS (
  SELECT patient_id, row_no, unnest(list_filter(list_transform(string_split(regexp_replace(replace(regexp_replace(tanggal, '^"+|"+$', '', 'g'), '""', '"'), '^"+|"+$', '', 'g'), '","'), lambda x: trim(regexp_replace(trim(x), '^"+|"+$', '', 'g'))), lambda x: x <> '')) AS item
  FROM r
  WHERE patient_id IS NOT NULL AND tanggal IS NOT NULL AND lower(tanggal) <> 'nan'
),
reg AS (
  SELECT patient_id, min(CAST(coalesce(CASE WHEN regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(item, '%Y-%m-%d') END, CASE WHEN regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(item, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(item, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(item, '%m/%d/%Y') END) AS DATE)) AS first_date FROM d GROUP BY patient_id
),
fac AS (
  SELECT patient_id, arg_min(desa, row_no) AS desa FROM r WHERE patient_id IS NOT NULL AND desa IS NOT NULL GROUP BY patient_id
)
SELECT reg.patient_id, 'ALIVE' AS patient_status, CAST(reg.first_date AS TIMESTAMP) AS registration_date,
  CAST(NULL AS DATE) AS death_date, fac.desa AS facility, fac.desa AS region
FROM reg LEFT JOIN fac ON fac.patient_id = reg.patient_id
WHERE reg.first_date IS NOT NULL
