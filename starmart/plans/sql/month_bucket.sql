SELECT report_id, tanggal, month FROM reports
