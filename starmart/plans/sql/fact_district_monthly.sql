SELECT row_number() OVER (ORDER BY month, district_id, case_id) AS id,
       district_id, case_id, month, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND district_id IS NOT NULL
GROUP BY month, district_id, case_id
