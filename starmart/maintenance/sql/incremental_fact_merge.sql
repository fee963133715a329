SELECT row_number() OVER (ORDER BY is_new, month, district_id, case_id) AS id,
       district_id, case_id, month, total,
       CASE WHEN is_new THEN 'inserted' WHEN added <> 0 THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT district_id, case_id, month, sum(n)::BIGINT AS total,
           min(received_at) >= TIMESTAMP '2022-02-01' AS is_new,
           sum(n) FILTER (received_at >= TIMESTAMP '2022-02-01') AS added
    FROM counts WHERE district_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
