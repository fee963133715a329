WITH released AS (
    SELECT * FROM (SELECT *, unnest([1, 2]) AS release_no FROM counts)
    WHERE tanggal IS NOT NULL AND (release_no = 2 OR received_at < '2022-02-01')
),
contents AS (
    SELECT release_no, n, unnest([
        {name: 'dim_province', row_key: [kode_prov, nama_prov]},
        {name: 'dim_district', row_key: [kode_kab, kode_prov, nama_kab]},
        {name: 'fact_province_daily', row_key: [kode_prov, tanggal, status]},
        {name: 'fact_province_monthly', row_key: [kode_prov, month, status]},
        {name: 'fact_province_yearly', row_key: [kode_prov, year, status]},
        {name: 'fact_district_daily', row_key: [kode_kab, tanggal, status]},
        {name: 'fact_district_monthly', row_key: [kode_kab, month, status]},
        {name: 'fact_district_yearly', row_key: [kode_kab, year, status]}
    ]) AS stored
    FROM released
),
sizes AS (
    SELECT release_no, stored.name AS table_name, count(DISTINCT stored.row_key) AS size,
           sum(n)::BIGINT AS total
    FROM contents WHERE stored.name LIKE 'dim%' OR stored.row_key[1] IS NOT NULL GROUP BY ALL
)
SELECT moment, table_name, release_no,
       if(table_name = 'dim_case', 11, coalesce(size, 0)) AS row_count,
       if(table_name LIKE 'fact%', coalesce(total, 0), NULL) AS total_sum
FROM (
    SELECT *, unnest([
        'dim_province', 'dim_district', 'dim_case',
        'fact_province_daily', 'fact_province_monthly', 'fact_province_yearly',
        'fact_district_daily', 'fact_district_monthly', 'fact_district_yearly'
    ]) AS table_name
    FROM (VALUES ('published', 1), ('stopped', 1), ('resumed', 2), ('rolled_back', 1))
        AS moments(moment, release_no)
) LEFT JOIN sizes USING (release_no, table_name)
