SELECT report_id, tanggal, kode_prov, kode_kab, status, case_id, raw_count AS total
FROM counts
ORDER BY total DESC NULLS LAST, report_id, tanggal, kode_prov, kode_kab, case_id
LIMIT 100
