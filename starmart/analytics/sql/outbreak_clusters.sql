WITH RECURSIVE reached AS (
    SELECT month, district_id, district_id AS origin FROM hot_districts
    UNION
    SELECT reached.month, neighbour_id, origin
    FROM reached
    JOIN neighbours USING (district_id)
    JOIN hot_districts AS hot ON hot.month = reached.month AND hot.district_id = neighbour_id
    WHERE origin < neighbour_id
)
SELECT month, district_id, cluster_id, count(*) OVER cluster AS cluster_districts,
       (sum(cases) OVER cluster)::BIGINT AS cluster_cases
FROM (SELECT month, district_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN hot_districts USING (month, district_id)
WINDOW cluster AS (PARTITION BY month, cluster_id)
