SELECT kode_prov AS province_id, case_id, left(tanggal, 7) AS month, sum(n)::BIGINT AS total
FROM ingested_counts WHERE kode_prov IS NOT NULL AND tanggal IS NOT NULL GROUP BY ALL
