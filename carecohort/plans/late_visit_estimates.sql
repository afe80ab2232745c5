WITH accepted AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS position FROM line_list)
  WHERE wilayah IS NOT NULL
    AND coalesce(CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tanggal_pendaftaran), '%d-%m-%Y'), try_strptime(trim(tanggal_pendaftaran), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m/%d/%Y') END) IS NOT NULL
    AND regexp_full_match(regexp_replace(trim(nik), '\.0$', ''), '[0-9]+')
    AND TRY_CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) IS NOT NULL
),
typed AS (
  SELECT *, year(uploaded_at) * 12 + month(uploaded_at) AS upload, trim(lower(nullif(district, ''))) AS place,
    row_number() OVER (ORDER BY uploaded_at, source_file, row_no, position) AS ord,
    CAST(regexp_replace(trim(nik), '\.0$', '') AS BIGINT) AS patient_id,
    coalesce(CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tanggal_pendaftaran), '%d-%m-%Y'), try_strptime(trim(tanggal_pendaftaran), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tanggal_pendaftaran), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tanggal_pendaftaran), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tanggal_pendaftaran), '%m/%d/%Y') END) AS reg,
    coalesce(CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(kunjungan_terakhir), '%d-%m-%Y'), try_strptime(trim(kunjungan_terakhir), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(kunjungan_terakhir), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(kunjungan_terakhir), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(kunjungan_terakhir), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(kunjungan_terakhir), '%m/%d/%Y') END) AS last,
    coalesce(CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tgl_kunjungan_ht), '%d-%m-%Y'), try_strptime(trim(tgl_kunjungan_ht), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_ht), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_ht), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_ht), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_ht), '%m/%d/%Y') END) AS ht,
    coalesce(CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN coalesce(try_strptime(trim(tgl_kunjungan_dm), '%d-%m-%Y'), try_strptime(trim(tgl_kunjungan_dm), '%m-%d-%Y')) END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_dm), '%Y-%m-%d') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(tgl_kunjungan_dm), '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(trim(tgl_kunjungan_dm), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(tgl_kunjungan_dm), '%m/%d/%Y') END) AS dm,
    TRY_CAST(nullif(regexp_replace(sistole, '[^0-9.]', '', 'g'), '.') AS DECIMAL(18, 6)) IS NOT NULL
      OR TRY_CAST(nullif(regexp_replace(diastole, '[^0-9.]', '', 'g'), '.') AS DECIMAL(18, 6)) IS NOT NULL AS has_bp,
    TRY_CAST(nullif(regexp_replace(gula_darah, '[^0-9.]', '', 'g'), '.') AS DECIMAL(18, 6)) IS NOT NULL AS has_sugar
  FROM accepted WHERE uploaded_at < date_trunc('month', DATE '{as_of}')
),
dated AS (
  SELECT patient_id, place, ord, upload, CASE WHEN ht IS NOT NULL AND dm IS NOT NULL AND has_sugar AND NOT has_bp THEN dm
    ELSE coalesce(ht, dm, last, reg) END AS encounter_date FROM typed
  UNION ALL
  SELECT patient_id, place, ord, upload, dm FROM typed WHERE ht IS NOT NULL AND dm IS NOT NULL AND has_sugar AND has_bp
),
visits AS (
  SELECT year(encounter_date) * 12 + month(encounter_date) AS m, arg_min(upload, ord) AS upload, arg_min({'name': place}, ord) AS place
  FROM dated GROUP BY patient_id, encounter_date
),
kept AS (SELECT * FROM visits WHERE m BETWEEN (SELECT min(upload) FROM typed) AND upload),
edge AS (SELECT year(DATE '{as_of}') * 12 + month(DATE '{as_of}') - 1 AS c),
delays AS (SELECT unnest(range(1, 1200)) AS d),
growth AS (
  SELECT d, coalesce((SELECT count(*) FROM kept WHERE m + d <= c AND upload - m <= d)
    / nullif((SELECT count(*) FROM kept WHERE m + d <= c AND upload - m <= d - 1), 0), 1) AS g
  FROM delays, edge WHERE d <= (SELECT max(c - m) FROM kept)
)
SELECT place.name AS district, make_date(CAST((m - 1) // 12 AS INTEGER), CAST((m - 1) % 12 + 1 AS INTEGER), 1) AS visit_month, count(*) AS visits,
  count(*) * coalesce((SELECT product(g) FROM growth, edge WHERE kept.m + d > c), 1) AS expected_visits
FROM kept GROUP BY place.name, m
