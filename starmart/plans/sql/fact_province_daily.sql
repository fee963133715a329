SELECT row_number() OVER (ORDER BY tanggal, province_id, case_id) AS id,
       province_id, case_id, tanggal AS date, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND province_id IS NOT NULL
GROUP BY tanggal, province_id, case_id
