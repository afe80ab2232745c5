WITH typed AS (
  SELECT source_file, row_no, uploaded_at, row_number() OVER () AS r,
    CASE WHEN regexp_full_match(regexp_replace(trim(nik), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) END AS patient_id,
    nama_pasien AS name, no_telp AS phone,
    CAST(coalesce(
      CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tgl_lahir), '%d-%m-%Y'), try_strptime(trim(tgl_lahir), '%m-%d-%Y')) END,
      CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_lahir), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_lahir), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_lahir), '%m/%d/%Y') END) AS DATE) AS birth
  FROM line_list WHERE wilayah IS NOT NULL
),
people AS (
  SELECT * REPLACE (
    nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g')), '') AS name,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 8) END AS phone),
    coalesce(replace(CAST(patient_id AS VARCHAR), left(CAST(patient_id AS VARCHAR), 1), '') <> '', false) AS usable
  FROM (
    SELECT * FROM typed
    UNION ALL SELECT NULL, NULL, NULL, NULL, patient_id, patient_name, phone_number, birth_date FROM patients
  )
),
known AS (SELECT DISTINCT patient_id, name, birth, phone FROM people WHERE usable),
lost AS (SELECT * FROM people WHERE NOT usable AND r IS NOT NULL),
pairs AS (
  SELECT r, patient_id FROM (SELECT r, name, birth, phone FROM lost) JOIN known USING (name, birth)
  UNION SELECT r, patient_id FROM (SELECT r, name, birth, phone FROM lost) JOIN known USING (name, phone)
  UNION SELECT r, patient_id FROM (SELECT r, name, birth, phone FROM lost) JOIN known USING (birth, phone)
),
counted AS (SELECT r, count(*) AS candidates, min(patient_id) AS only_one FROM pairs GROUP BY r)
SELECT source_file, row_no, uploaded_at, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN only_one END AS recovered_id
FROM lost LEFT JOIN counted USING (r)
