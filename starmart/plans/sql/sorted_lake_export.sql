SELECT row_number() OVER (ORDER BY tanggal, kode_prov, kode_kab, report_id, received_at) AS row_id,
       report_id, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_'), received_at
FROM case_reports
