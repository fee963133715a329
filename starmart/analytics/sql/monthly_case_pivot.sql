SELECT district_id, month, status_name,
       (sum(n) FILTER (status_detail = 'dikarantina'))::BIGINT AS dikarantina,
       (sum(n) FILTER (status_detail = 'diisolasi'))::BIGINT AS diisolasi,
       (sum(n) FILTER (status_detail = 'discarded'))::BIGINT AS discarded,
       (sum(n) FILTER (status_detail = 'meninggal'))::BIGINT AS meninggal,
       (sum(n) FILTER (status_detail = 'sembuh'))::BIGINT AS sembuh
FROM counts WHERE district_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
