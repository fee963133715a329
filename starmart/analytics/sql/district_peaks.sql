WITH days AS (
    SELECT district_id, case_id, report_date, sum(n)::BIGINT AS day_total
    FROM counts WHERE district_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
SELECT district_id, case_id, sum(day_total)::BIGINT AS total,
       min(report_date) FILTER (day_total > 0) AS first_date,
       first(report_date ORDER BY day_total DESC, report_date) AS peak_date,
       max(day_total) AS peak_total,
       min(report_date) FILTER (overall > 0 AND 2 * so_far >= overall) AS half_date
FROM (
    SELECT *, sum(day_total) OVER (series ORDER BY report_date) AS so_far,
           sum(day_total) OVER series AS overall
    FROM days WINDOW series AS (PARTITION BY district_id, case_id)
)
GROUP BY district_id, case_id
