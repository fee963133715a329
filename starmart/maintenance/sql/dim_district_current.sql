SELECT kode_kab AS district_id,
       last(kode_prov ORDER BY received_at, report_id)
           FILTER (kode_prov IS NOT NULL) AS province_id,
       last(nama_kab ORDER BY received_at, report_id)
           FILTER (nama_kab IS NOT NULL) AS district_name,
       count(DISTINCT nama_kab) AS name_count, count(DISTINCT kode_prov) AS province_count
FROM case_reports WHERE kode_kab IS NOT NULL GROUP BY kode_kab
