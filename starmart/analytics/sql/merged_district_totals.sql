WITH RECURSIVE mergers AS (SELECT * FROM district_register WHERE merged_into IS NOT NULL),
reached AS (
    SELECT kode_kab, merged_into AS code FROM mergers
    UNION
    SELECT reached.kode_kab, merged_into FROM reached JOIN mergers ON mergers.kode_kab = code
)
SELECT coalesce(code, kode_kab) AS district_id, year, case_id, sum(n)::BIGINT AS total,
       count(DISTINCT kode_kab) AS source_codes
FROM counts LEFT JOIN (
    SELECT * FROM reached WHERE code NOT IN (SELECT kode_kab FROM mergers)
) USING (kode_kab)
WHERE kode_kab IS NOT NULL AND year IS NOT NULL
GROUP BY coalesce(code, kode_kab), year, case_id
