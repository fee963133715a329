WITH pooled AS (
    SELECT *, sum(if(district_id IS NULL, reported, 0)) OVER province AS pool,
           sum(if(district_id IS NULL, 0, greatest(reported, 0))) OVER province AS claims
    FROM (
        SELECT province_id, month, district_id, sum(new_cases)::BIGINT AS reported
        FROM reports WHERE province_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
    )
    WINDOW province AS (PARTITION BY province_id, month)
),
quotas AS (
    SELECT *, CASE WHEN pool > 0 AND reported > 0 AND district_id IS NOT NULL
                   THEN pool * reported END AS quota
    FROM pooled
),
shared AS (
    SELECT *, row_number() OVER (province ORDER BY quota % claims DESC, district_id) AS place,
           pool - sum(quota // claims) OVER province AS units_left
    FROM quotas
    WINDOW province AS (PARTITION BY province_id, month)
)
SELECT province_id, month, district_id, reported,
       CASE WHEN quota IS NOT NULL THEN quota // claims + (place <= units_left)::INT
            WHEN district_id IS NULL AND pool > 0 AND claims > 0 THEN -pool
            ELSE 0 END::BIGINT AS allocated,
       reported + allocated AS total
FROM shared
