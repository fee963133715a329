SELECT *,
       (sum(total) OVER (PARTITION BY district_id, case_id ORDER BY report_date))::BIGINT
           AS cumulative,
       (sum(total) OVER (
           PARTITION BY district_id, case_id, year(report_date) ORDER BY report_date
       ))::BIGINT AS year_to_date
FROM (
    SELECT district_id, case_id, report_date, sum(n)::BIGINT AS total
    FROM counts WHERE district_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
