SELECT report_id, tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_'), first_received, received_at
FROM latest_reports JOIN (
    SELECT report_id, min(received_at) AS first_received FROM case_reports GROUP BY report_id
) USING (report_id)
