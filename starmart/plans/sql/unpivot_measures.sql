SELECT report_id, tanggal, kode_prov, kode_kab, status, case_id, raw_count AS total FROM counts
