SELECT report_id, revision_id, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_')
FROM revised_reports
