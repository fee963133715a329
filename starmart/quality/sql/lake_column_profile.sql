WITH frequencies AS (
    SELECT column_name, value, count(*) AS n,
           {number: CASE WHEN column_name IN (SELECT status FROM cases)
                         THEN value::BIGINT ELSE 0 END, text: value} AS sort_key
    FROM (
        SELECT tanggal, kode_prov, nama_prov, kode_kab, nama_kab,
               COLUMNS('^(suspect|closecontact|probable|confirmation)_')::VARCHAR
        FROM case_reports
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, (SELECT count(*) FROM case_reports) AS row_count,
       ((SELECT count(*) FROM case_reports) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       min(sort_key).text AS min_value, max(sort_key).text AS max_value,
       first(value ORDER BY n DESC, sort_key) AS top_value, coalesce(max(n), 0) AS top_count
FROM (
    SELECT unnest(['tanggal', 'kode_prov', 'nama_prov', 'kode_kab', 'nama_kab']) AS column_name
    UNION ALL SELECT status FROM cases
) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
