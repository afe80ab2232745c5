WITH r AS (
  SELECT row_no, desa, CASE WHEN regexp_full_match(regexp_replace(trim(no_mr), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(no_mr), '\.0$', '') AS BIGINT) END AS patient_id,
    list_filter(list_transform(string_split(regexp_replace(replace(regexp_replace(tanggal, '^"+|"+$', '', 'g'), '""', '"'), '^"+|"+$', '', 'g'), '","'), lambda x: trim(regexp_replace(trim(x), '^"+|"+$', '', 'g'))), lambda x: x <> '') AS ds,
    list_filter(list_transform(string_split(regexp_replace(tekanan_darah, '^"+|"+$', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '') AS bps,
    CASE WHEN gula_darah IS NULL OR lower(gula_darah) = 'nan' THEN []::VARCHAR[] ELSE list_filter(list_transform(string_split(regexp_replace(gula_darah, '^"+|"+$', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '') END AS ss
  FROM visit_lists
  WHERE tanggal IS NOT NULL AND tekanan_darah IS NOT NULL AND lower(tekanan_darah) <> 'nan'
),
p AS (
  SELECT patient_id, row_no, desa, ds, bps, ss, unnest(range(0, least(len(ds), len(bps)))) AS pos
  FROM r WHERE patient_id IS NOT NULL
),
v AS (
  SELECT patient_id, row_no, pos, desa,
    CAST(coalesce(CASE WHEN regexp_full_match(ds[pos + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ds[pos + 1], '%Y-%m-%d') END, CASE WHEN regexp_full_match(ds[pos + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ds[pos + 1], '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(ds[pos + 1], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ds[pos + 1], '%m/%d/%Y') END) AS DATE) AS d,
    bps[pos + 1] AS bp,
    CASE WHEN pos < len(ss) THEN ss[pos + 1] END AS s
  FROM p
),
w AS (
  SELECT patient_id, row_no, pos, desa, CAST(d AS TIMESTAMP) AS encounter_date,
    TRY_CAST(trim(split_part(bp, '/', 1)) AS INTEGER) AS sys,
    TRY_CAST(trim(split_part(bp, '/', 2)) AS INTEGER) AS dia,
    CASE WHEN strpos(s, ':') > 0 THEN trim(substr(s, 1, strpos(s, ':') - 1)) ELSE 'RBS' END AS st,
    TRY_CAST(trim(CASE WHEN strpos(s, ':') > 0 THEN substr(s, strpos(s, ':') + 1) ELSE s END) AS DOUBLE) AS sv
  FROM v
  WHERE d IS NOT NULL AND regexp_full_match(bp, '[+-]?[0-9]+\s*/\s*[+-]?[0-9]+')
)
SELECT patient_id, encounter_date,
  arg_min({'f': desa}, row_no * 100000 + pos).f AS facility,
  arg_min(sys, row_no * 100000 + pos) AS systolic_bp,
  arg_min(dia, row_no * 100000 + pos) AS diastolic_bp,
  arg_min(st, row_no * 100000 + pos) FILTER (WHERE sv IS NOT NULL) AS blood_sugar_type,
  arg_min(sv, row_no * 100000 + pos) FILTER (WHERE sv IS NOT NULL) AS blood_sugar_value
FROM w
WHERE sys IS NOT NULL AND dia IS NOT NULL
GROUP BY patient_id, encounter_date
