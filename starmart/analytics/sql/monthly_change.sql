WITH totals AS (
    SELECT province_id, month, date_trunc('month', report_date) AS first_day, case_id,
           sum(n)::BIGINT AS total
    FROM counts WHERE province_id IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
SELECT now.province_id, now.month, now.case_id, now.total,
       previous.total AS previous_total, year_ago.total AS year_ago_total,
       CASE WHEN previous.total > 0 THEN (now.total - previous.total) / previous.total END AS growth
FROM totals AS now
LEFT JOIN totals AS previous
       ON previous.province_id = now.province_id AND previous.case_id = now.case_id
      AND previous.first_day = now.first_day - INTERVAL 1 MONTH
LEFT JOIN totals AS year_ago
       ON year_ago.province_id = now.province_id AND year_ago.case_id = now.case_id
      AND year_ago.first_day = now.first_day - INTERVAL 1 YEAR
