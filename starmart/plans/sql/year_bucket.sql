SELECT report_id, tanggal, year FROM reports
