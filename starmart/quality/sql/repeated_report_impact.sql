SELECT province_id, month, case_id, sum(n)::BIGINT AS loaded_total,
       sum(if(copy_no = 1 AND is_latest, n, 0))::BIGINT AS single_total,
       sum(if(copy_no = 1 AND NOT is_latest, n, 0))::BIGINT AS from_resends,
       sum(if(copy_no > 1, n, 0))::BIGINT AS from_copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id, received_at, case_id) AS copy_no,
           received_at = max(received_at) OVER (PARTITION BY report_id) AS is_latest
    FROM counts
)
WHERE province_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
