SELECT DISTINCT district_id, province_id, nama_kab AS district_name FROM reports
