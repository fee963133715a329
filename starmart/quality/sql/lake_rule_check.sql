SELECT province_id, count(*) AS row_count,
       count(*) FILTER (tanggal IS NULL) AS null_date,
       count(*) FILTER (tanggal IS NOT NULL AND report_date IS NULL) AS bad_date,
       count(*) FILTER (report_date > received_at::DATE) AS future_date,
       count(*) FILTER (kode_kab IS NULL) AS null_district,
       count(kode_kab) FILTER (NOT is_registered) AS unknown_district,
       count(*) FILTER (list_count(measures) < 11) AS null_measure,
       count(*) FILTER (list_min(measures) < 0) AS negative_measure
FROM (
    SELECT *, list_value(*COLUMNS('^(suspect|closecontact|probable|confirmation)_')) AS measures,
           kode_kab IN (SELECT kode_kab FROM district_register) AS is_registered
    FROM reports
)
GROUP BY province_id
