SELECT field_name,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(value_type)
            WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
            ELSE 'float' END AS json_type,
       lower(field_name) AS lake_column,
       status IS NOT NULL OR lower(field_name)
           IN ('tanggal', 'kode_prov', 'nama_prov', 'kode_kab', 'nama_kab') AS used_by_load,
       count(*) AS records, count(DISTINCT file_id) AS files, min(fetched_at) AS first_fetched
FROM fields LEFT JOIN cases ON status = lower(field_name)
GROUP BY ALL
