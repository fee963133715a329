WITH extras AS (
    SELECT file_id, record_no, lower(field_name) AS name, value, coalesce(CASE
        WHEN name IN ('report_id', 'clinic_id') THEN
            regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND try_cast(value AS DECIMAL(38, 18)) = try_cast(value AS BIGINT)
        WHEN name = 'verified' THEN value_type = 'BOOLEAN'
        ELSE name = 'note'
    END, false) AS fits
    FROM fields
    WHERE value IS NOT NULL
      AND name NOT IN ('tanggal', 'kode_prov', 'nama_prov', 'kode_kab', 'nama_kab')
      AND lower(field_name) NOT IN (SELECT status FROM cases)
)
SELECT file_id, any_value(field['tanggal']) AS tanggal, any_value(field['kode_kab']) AS kode_kab,
       (any_value(value) FILTER (fits AND name = 'report_id'))::BIGINT AS report_id,
       (any_value(value) FILTER (fits AND name = 'clinic_id'))::BIGINT AS clinic_id,
       (any_value(value) FILTER (fits AND name = 'verified'))::BOOLEAN AS verified,
       any_value(field['note']) AS note,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT fits), '') AS untyped_fields
FROM records LEFT JOIN extras USING (file_id, record_no)
WHERE NOT is_bad
GROUP BY file_id, record_no
