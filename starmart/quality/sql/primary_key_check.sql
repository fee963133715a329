SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
       count(*) AS row_count
FROM (
    SELECT 'dim_province' AS table_name, kode_prov AS key_value
    FROM case_reports GROUP BY kode_prov, nama_prov
    UNION ALL
    SELECT 'dim_district', kode_kab FROM case_reports GROUP BY kode_kab, kode_prov, nama_kab
    UNION ALL
    SELECT 'dim_case', case_id::VARCHAR FROM cases
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
