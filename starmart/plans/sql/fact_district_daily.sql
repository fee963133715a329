SELECT row_number() OVER (ORDER BY tanggal, district_id, case_id) AS id,
       district_id, case_id, tanggal AS date, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND district_id IS NOT NULL
GROUP BY tanggal, district_id, case_id
