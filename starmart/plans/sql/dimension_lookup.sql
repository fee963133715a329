SELECT tanggal AS date, province_id, status, case_id, sum(n)::BIGINT AS total
FROM counts WHERE tanggal IS NOT NULL AND province_id IS NOT NULL GROUP BY ALL
