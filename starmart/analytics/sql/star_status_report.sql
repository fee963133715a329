WITH votes AS (
    SELECT unnest(['district_name', 'province_id', 'province_name']) AS kind,
           unnest([kode_kab, kode_kab, kode_prov]) AS code,
           unnest([nama_kab, kode_prov, nama_prov]) AS label
    FROM reports WHERE tanggal IS NOT NULL
),
labels AS (
    SELECT kind, code, label FROM votes WHERE label IS NOT NULL GROUP BY kind, code, label
    QUALIFY row_number() OVER (PARTITION BY kind, code ORDER BY count(*) DESC, label) = 1
)
SELECT year, district_id, named.label AS district_name, home.label AS province_id,
       province.label AS province_name, status_name, status_detail, total
FROM (
    SELECT year, district_id, status_name, status_detail, sum(n)::BIGINT AS total
    FROM counts WHERE year IS NOT NULL AND district_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN labels AS named ON named.kind = 'district_name' AND named.code = district_id
LEFT JOIN labels AS home ON home.kind = 'province_id' AND home.code = district_id
LEFT JOIN labels AS province ON province.kind = 'province_name' AND province.code = home.label
