SELECT * FROM case_reports
