SELECT row_number() OVER (ORDER BY year, district_id, case_id) AS id,
       district_id, case_id, year, sum(n)::BIGINT AS total
FROM counts
WHERE tanggal IS NOT NULL AND district_id IS NOT NULL
GROUP BY year, district_id, case_id
