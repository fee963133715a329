SELECT row_number() OVER (ORDER BY month, province_id, case_id) AS id,
       province_id, case_id, month, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND province_id IS NOT NULL
GROUP BY month, province_id, case_id
