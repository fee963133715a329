SELECT row_number() OVER (ORDER BY year, province_id, case_id) AS id,
       province_id, case_id, year, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND province_id IS NOT NULL
GROUP BY year, province_id, case_id
