WITH declared AS (
    SELECT 'dim_province' AS table_name, ['province_id', 'province_name'] AS names,
           ['string', 'string'] AS types,
           (SELECT count(DISTINCT [kode_prov, nama_prov]) FROM case_reports) AS row_count
    UNION ALL
    SELECT 'dim_district', ['district_id', 'province_id', 'district_name'],
           ['string', 'string', 'string'],
           (SELECT count(DISTINCT [kode_kab, kode_prov, nama_kab]) FROM case_reports)
    UNION ALL
    SELECT 'dim_case', ['id', 'status_name', 'status_detail', 'status'],
           ['int', 'string', 'string', 'string'], (SELECT count(*) FROM cases)
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       unnest(types) AS data_type, row_count
FROM declared
