SELECT file_id, verdict, clashing_keys,
       CASE WHEN verdict = 'ok' THEN count(record_no) END AS records,
       CASE WHEN verdict = 'ok' THEN count(record_no) FILTER (is_bad) END AS bad_records,
       CASE WHEN verdict = 'ok'
            THEN count(record_no) FILTER (field['tanggal'] IS NULL) END AS undated_records
FROM verdicts LEFT JOIN records USING (file_id)
GROUP BY file_id, verdict, clashing_keys
