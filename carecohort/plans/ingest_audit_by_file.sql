WITH r AS (
  SELECT source_file, uploaded_at,
    CASE WHEN wilayah IS NULL THEN 'blank'
         WHEN (CASE WHEN tanggal_pendaftaran IS NULL OR trim(tanggal_pendaftaran) = '' OR lower(trim(tanggal_pendaftaran)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m/%d/%Y') END) END) IS NULL THEN 'no_registration_date'
         WHEN (CASE WHEN regexp_full_match(regexp_replace(trim(nik), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) END) IS NULL THEN 'bad_patient_id' END AS reason
  FROM line_list
)
SELECT source_file, uploaded_at,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE reason = 'blank') AS BIGINT) AS blank_rows,
  CAST(count(*) FILTER (WHERE reason = 'no_registration_date') AS BIGINT) AS rejected_no_registration,
  CAST(count(*) FILTER (WHERE reason = 'bad_patient_id') AS BIGINT) AS rejected_bad_patient_id,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted
FROM r
GROUP BY source_file, uploaded_at
