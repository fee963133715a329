SELECT *,
       (sum(added) OVER (PARTITION BY province_id, month, case_id ORDER BY known_on))::BIGINT
           AS total,
       (sum(added) OVER (PARTITION BY province_id, month, case_id))::BIGINT AS final_total
FROM (
    SELECT province_id, month, case_id, received_at::DATE AS known_on, sum(n)::BIGINT AS added
    FROM counts WHERE province_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
