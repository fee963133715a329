WITH numeric_feed AS (
    SELECT tanggal::VARCHAR AS tanggal, kode_kab::VARCHAR AS kode_kab,
           COLUMNS('^(suspect|closecontact|probable|confirmation)_')
    FROM (
        SELECT *, list_value(*COLUMNS('^(suspect|closecontact|probable|confirmation)_')) AS measures
        FROM numeric_reports
    )
    WHERE list_bool_and([
        x IS NULL OR isnan(x) OR (x = trunc(x) AND try_cast(x AS BIGINT) IS NOT NULL)
        FOR x IN measures
    ])
),
lake AS (
    SELECT 'reports' AS feed, tanggal, kode_kab, case_id, n FROM counts
    UNION ALL SELECT 'files', tanggal, kode_kab, case_id, n FROM ingested_counts
    UNION ALL SELECT 'numeric', tanggal, kode_kab, case_id, coalesce(try_cast(n AS BIGINT), 0)
    FROM (
        FROM numeric_feed
        UNPIVOT INCLUDE NULLS (n FOR status IN (COLUMNS(* EXCLUDE (tanggal, kode_kab))))
    ) JOIN cases USING (status)
)
SELECT row_number() OVER (ORDER BY left(tanggal, 7), kode_kab, case_id) AS id,
       kode_kab AS district_id, case_id, left(tanggal, 7) AS month, sum(n)::BIGINT AS total,
       sum(if(feed = 'reports', n, 0))::BIGINT AS from_reports,
       sum(if(feed = 'files', n, 0))::BIGINT AS from_files,
       sum(if(feed = 'numeric', n, 0))::BIGINT AS from_numeric
FROM lake WHERE tanggal IS NOT NULL AND kode_kab IS NOT NULL
GROUP BY left(tanggal, 7), kode_kab, case_id
