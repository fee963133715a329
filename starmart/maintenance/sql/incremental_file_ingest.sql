SELECT file_id, if(fetched_at < TIMESTAMP '2022-01-01', 1, 2) AS run_no,
       CASE WHEN verdict <> 'ok' THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY body ORDER BY fetched_at, file_id) > 1
            THEN 'repeat' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', coalesce(good_records, 0), 0) AS lake_rows
FROM verdicts LEFT JOIN (
    SELECT file_id, count(*) AS good_records FROM records WHERE NOT is_bad GROUP BY file_id
) USING (file_id)
