WITH RECURSIVE reached(month, district_id, hops, nearest_hot) USING KEY (month, district_id) AS (
    SELECT month, district_id, 0, district_id FROM hot_districts
    UNION ALL
    SELECT reached.month, neighbour_id, min(reached.hops) + 1, min(reached.nearest_hot)
    FROM reached
    JOIN neighbours USING (district_id)
    ANTI JOIN recurring.reached AS known
      ON known.month = reached.month AND known.district_id = neighbour_id
    GROUP BY reached.month, neighbour_id
)
SELECT month, district_id, hops, nearest_hot
FROM (
    SELECT unnest((SELECT list(DISTINCT month) FROM hot_districts)) AS month, district_id
    FROM districts
) LEFT JOIN reached USING (month, district_id)
