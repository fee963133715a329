SELECT DISTINCT province_id, nama_prov AS province_name FROM reports
