SELECT province_id, month, case_id,
       (row_number() OVER (contest ORDER BY total DESC, district_id))::INT AS place,
       district_id, total, total / sum(total) OVER contest AS share
FROM (
    SELECT province_id, month, case_id, district_id, sum(n)::BIGINT AS total
    FROM counts WHERE province_id IS NOT NULL AND month IS NOT NULL AND district_id IS NOT NULL
    GROUP BY ALL HAVING total > 0
)
WINDOW contest AS (PARTITION BY province_id, month, case_id)
QUALIFY place <= 5
