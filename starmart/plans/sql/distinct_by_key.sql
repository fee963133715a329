SELECT report_id, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_'), received_at
FROM latest_reports
