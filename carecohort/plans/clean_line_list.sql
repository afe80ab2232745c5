WITH r AS (
  SELECT *, CASE WHEN gula_darah IS NULL OR regexp_replace(gula_darah, '[^0-9.]', '', 'g') IN ('', '.') OR length(regexp_replace(gula_darah, '[^0-9.]', '', 'g')) - length(replace(regexp_replace(gula_darah, '[^0-9.]', '', 'g'), '.', '')) >= 2 THEN NULL ELSE TRY_CAST(regexp_replace(gula_darah, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END AS sugar_value_
  FROM line_list
  WHERE wilayah IS NOT NULL
)
SELECT source_file, row_no, uploaded_at,
  CASE WHEN regexp_full_match(regexp_replace(trim(nik), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) END AS patient_id,
  nama_pasien AS patient_name,
  jenis_kelamin AS gender,
  no_telp AS phone_number,
  CAST(CASE WHEN tgl_lahir IS NULL OR trim(tgl_lahir) = '' OR lower(trim(tgl_lahir)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_lahir), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_lahir), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_lahir), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_lahir), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tgl_lahir), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_lahir), '%m/%d/%Y') END) END AS DATE) AS birth_date,
  CASE WHEN tanggal_pendaftaran IS NULL OR trim(tanggal_pendaftaran) = '' OR lower(trim(tanggal_pendaftaran)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m/%d/%Y') END) END AS registration_date,
  CASE WHEN kunjungan_terakhir IS NULL OR trim(kunjungan_terakhir) = '' OR lower(trim(kunjungan_terakhir)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(kunjungan_terakhir), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(kunjungan_terakhir), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(kunjungan_terakhir), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(kunjungan_terakhir), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(kunjungan_terakhir), '%m/%d/%Y') END) END AS last_visit,
  CASE WHEN tgl_kunjungan_ht IS NULL OR trim(tgl_kunjungan_ht) = '' OR lower(trim(tgl_kunjungan_ht)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_ht), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_ht), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_ht), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_ht), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_ht), '%m/%d/%Y') END) END AS htn_followup,
  CASE WHEN tgl_kunjungan_dm IS NULL OR trim(tgl_kunjungan_dm) = '' OR lower(trim(tgl_kunjungan_dm)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_dm), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_dm), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_dm), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_dm), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_dm), '%m/%d/%Y') END) END AS dm_followup,
  CASE WHEN sistole IS NULL OR regexp_replace(sistole, '[^0-9.]', '', 'g') IN ('', '.') OR length(regexp_replace(sistole, '[^0-9.]', '', 'g')) - length(replace(regexp_replace(sistole, '[^0-9.]', '', 'g'), '.', '')) >= 2 THEN NULL ELSE TRY_CAST(regexp_replace(sistole, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END AS systolic,
  CASE WHEN diastole IS NULL OR regexp_replace(diastole, '[^0-9.]', '', 'g') IN ('', '.') OR length(regexp_replace(diastole, '[^0-9.]', '', 'g')) - length(replace(regexp_replace(diastole, '[^0-9.]', '', 'g'), '.', '')) >= 2 THEN NULL ELSE TRY_CAST(regexp_replace(diastole, '[^0-9.]', '', 'g') AS DECIMAL(18,6)) END AS diastolic,
  sugar_value_ AS sugar_value,
  CASE WHEN sugar_value_ IS NOT NULL AND coalesce(jenis_gula_darah, '') = '' THEN 'RBS' ELSE jenis_gula_darah END AS sugar_type,
  CAST(CASE WHEN tgl_terjadwal IS NULL OR trim(tgl_terjadwal) = '' OR lower(trim(tgl_terjadwal)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tgl_terjadwal), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_terjadwal), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tgl_terjadwal), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_terjadwal), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_terjadwal), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_terjadwal), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_terjadwal), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_terjadwal), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tgl_terjadwal), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_terjadwal), '%m/%d/%Y') END) END AS DATE) AS scheduled_date,
  CAST(CASE WHEN tgl_panggilan IS NULL OR trim(tgl_panggilan) = '' OR lower(trim(tgl_panggilan)) = 'nan' THEN NULL ELSE coalesce(CASE WHEN regexp_full_match(trim(tgl_panggilan), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_panggilan), '%d-%m-%Y') END, CASE WHEN regexp_full_match(trim(tgl_panggilan), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_panggilan), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_panggilan), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_panggilan), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_panggilan), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(trim(tgl_panggilan), '%m-%d-%Y') END, CASE WHEN regexp_full_match(trim(tgl_panggilan), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_panggilan), '%m/%d/%Y') END) END AS DATE) AS call_date,
  nullif(replace(lower(jenis_hasil), ' ', '_'), '') AS call_result,
  alasan_dihapus AS removed_reason,
  coalesce(nullif(wilayah, ''), 'Global') AS level_1,
  nullif(district, '') AS level_2,
  coalesce(nullif(puskesmas, ''), 'UNKNOWN') AS level_3,
  nullif(shc, '') AS level_4,
  nullif(village, '') AS level_5,
  nullif(small_village, '') AS level_6
FROM r
