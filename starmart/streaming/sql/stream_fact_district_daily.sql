SELECT district_id, case_id, tanggal AS date, sum(n)::BIGINT AS total
FROM counts WHERE district_id IS NOT NULL AND tanggal IS NOT NULL GROUP BY ALL
