WITH accepted AS (
  SELECT * FROM line_list
  WHERE wilayah IS NOT NULL
    AND coalesce(CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tanggal_pendaftaran), '%d-%m-%Y'), try_strptime(trim(tanggal_pendaftaran), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m/%d/%Y') END) IS NOT NULL
    AND regexp_full_match(regexp_replace(trim(nik), '\.0$', ''), '[0-9]+')
    AND TRY_CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) IS NOT NULL
),
cells AS (
  UNPIVOT (SELECT source_file, row_no, uploaded_at, tgl_lahir, kunjungan_terakhir, tgl_kunjungan_ht, tgl_kunjungan_dm, tgl_terjadwal, tgl_panggilan, sistole, diastole, gula_darah FROM accepted)
  ON tgl_lahir, kunjungan_terakhir, tgl_kunjungan_ht, tgl_kunjungan_dm, tgl_terjadwal, tgl_panggilan, sistole, diastole, gula_darah INTO NAME column_name VALUE cell
),
typed AS (
  SELECT *, column_name IN ('sistole', 'diastole', 'gula_darah') AS is_reading, regexp_replace(cell, '[^0-9.]', '', 'g') AS kept,
    coalesce(CASE WHEN regexp_full_match(trim(cell), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(cell), '%d-%m-%Y'), try_strptime(trim(cell), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(cell), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(cell), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(cell), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(cell), '%m/%d/%Y') END) AS as_date
  FROM cells
  WHERE lower(trim(cell)) NOT IN ('', 'nan')
),
judged AS (
  SELECT *, CASE
    WHEN NOT is_reading THEN CASE WHEN as_date IS NULL THEN 'unreadable' END
    WHEN TRY_CAST(kept AS DECIMAL(18, 6)) IS NULL OR kept = '.' THEN 'unreadable'
    WHEN NOT regexp_matches(cell, '^[^0-9.]*[0-9.]+[^0-9.]*$') OR regexp_matches(cell, '-[0-9.]') THEN 'misread'
  END AS problem
  FROM typed
)
SELECT source_file, row_no, uploaded_at, column_name, problem FROM judged WHERE problem IS NOT NULL
