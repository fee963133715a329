SELECT table_name, id,
       CASE WHEN area_level = 'province' THEN area_id END AS province_id,
       CASE WHEN area_level = 'district' THEN area_id END AS district_id,
       case_id, period, NULL::VARCHAR AS name, total
FROM facts
UNION ALL BY NAME
SELECT DISTINCT 'dim_province' AS table_name, province_id, nama_prov AS name
FROM reports WHERE tanggal IS NOT NULL
UNION ALL BY NAME
SELECT DISTINCT 'dim_district' AS table_name, province_id, district_id, nama_kab AS name
FROM reports WHERE tanggal IS NOT NULL
UNION ALL BY NAME
SELECT 'dim_case' AS table_name, case_id AS id, status AS name FROM cases
