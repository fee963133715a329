WITH by_grain AS (
    SELECT *, unnest(['daily', 'monthly', 'yearly']) AS grain,
           unnest([tanggal, left(tanggal, 7), left(tanggal, 4)]) AS period
    FROM ingested_counts WHERE tanggal IS NOT NULL
),
members AS (
    SELECT field['kode_prov'] AS province_id, field['nama_prov'] AS province_name,
           field['kode_kab'] AS district_id, field['nama_kab'] AS district_name
    FROM records WHERE NOT is_bad AND field['tanggal'] IS NOT NULL
)
SELECT 'fact_province_' || grain AS table_name,
       row_number() OVER (PARTITION BY grain ORDER BY period, kode_prov, case_id) AS id,
       kode_prov AS province_id, NULL::VARCHAR AS district_id, case_id, period,
       NULL::VARCHAR AS name, sum(n)::BIGINT AS total
FROM by_grain WHERE kode_prov IS NOT NULL GROUP BY grain, period, kode_prov, case_id
UNION ALL BY NAME
SELECT 'fact_district_' || grain AS table_name,
       row_number() OVER (PARTITION BY grain ORDER BY period, kode_kab, case_id) AS id,
       kode_kab AS district_id, case_id, period, sum(n)::BIGINT AS total
FROM by_grain WHERE kode_kab IS NOT NULL GROUP BY grain, period, kode_kab, case_id
UNION ALL BY NAME
SELECT DISTINCT 'dim_province' AS table_name, province_id, province_name AS name FROM members
UNION ALL BY NAME
SELECT DISTINCT 'dim_district' AS table_name, province_id, district_id, district_name AS name
FROM members
UNION ALL BY NAME
SELECT 'dim_case' AS table_name, case_id AS id, status AS name FROM cases
