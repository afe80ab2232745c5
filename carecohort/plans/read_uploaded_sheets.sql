WITH head AS (
  SELECT source_file, uploaded_at, min(row_id) AS head_id, arg_min(cells, row_id) AS cells
  FROM sheet_rows GROUP BY ALL
),
named AS (
  SELECT source_file, uploaded_at, head_id,
    list_transform(cells, lambda x: trim(regexp_replace(lower(x), '[^a-z0-9_]+', '_', 'g'), '_')) AS n
  FROM head
)
SELECT s.source_file, s.row_id, s.uploaded_at,
  s.cells[list_position(h.n, 'wilayah')] AS wilayah,
  s.cells[list_position(h.n, 'district')] AS district,
  s.cells[list_position(h.n, 'puskesmas')] AS puskesmas,
  s.cells[list_position(h.n, 'shc')] AS shc,
  s.cells[list_position(h.n, 'village')] AS village,
  s.cells[list_position(h.n, 'small_village')] AS small_village,
  s.cells[list_position(h.n, 'nik')] AS nik,
  s.cells[list_position(h.n, 'no_rm_lama')] AS no_rm_lama,
  s.cells[list_position(h.n, 'nama_pasien')] AS nama_pasien,
  s.cells[list_position(h.n, 'jenis_kelamin')] AS jenis_kelamin,
  s.cells[list_position(h.n, 'no_telp')] AS no_telp,
  s.cells[list_position(h.n, 'tgl_lahir')] AS tgl_lahir,
  s.cells[list_position(h.n, 'tanggal_pendaftaran')] AS tanggal_pendaftaran,
  s.cells[list_position(h.n, 'kunjungan_terakhir')] AS kunjungan_terakhir,
  s.cells[list_position(h.n, 'tgl_kunjungan_ht')] AS tgl_kunjungan_ht,
  s.cells[list_position(h.n, 'tgl_kunjungan_dm')] AS tgl_kunjungan_dm,
  s.cells[list_position(h.n, 'sistole')] AS sistole,
  s.cells[list_position(h.n, 'diastole')] AS diastole,
  s.cells[list_position(h.n, 'gula_darah')] AS gula_darah,
  s.cells[list_position(h.n, 'jenis_gula_darah')] AS jenis_gula_darah,
  s.cells[list_position(h.n, 'tgl_terjadwal')] AS tgl_terjadwal,
  s.cells[list_position(h.n, 'tgl_panggilan')] AS tgl_panggilan,
  s.cells[list_position(h.n, 'jenis_hasil')] AS jenis_hasil,
  s.cells[list_position(h.n, 'alasan_dihapus')] AS alasan_dihapus
FROM sheet_rows s JOIN named h
  ON s.source_file IS NOT DISTINCT FROM h.source_file AND s.uploaded_at IS NOT DISTINCT FROM h.uploaded_at
WHERE s.row_id > h.head_id AND s.cells[1] IS NOT NULL
