WITH homes AS (
    SELECT district_id, first(province_id ORDER BY votes DESC, province_id) AS home
    FROM (
        SELECT district_id, province_id, count(*) AS votes FROM reports
        WHERE tanggal IS NOT NULL AND province_id IS NOT NULL GROUP BY ALL
    ) GROUP BY district_id
)
SELECT province_id, month, case_id, sum(filed)::BIGINT AS province_total,
       sum(loose)::BIGINT AS unassigned, sum(at_home)::BIGINT AS district_total,
       (sum(filed) - sum(loose) - sum(at_home))::BIGINT AS unexplained
FROM (
    SELECT province_id, month, case_id, n AS filed, if(district_id IS NULL, n, 0) AS loose,
           0 AS at_home
    FROM counts
    UNION ALL
    SELECT home, month, case_id, 0, 0, n FROM counts JOIN homes USING (district_id)
)
WHERE province_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
