SELECT province_id, month, count(*) AS reports,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
       max(delay) AS max_days, count(*) FILTER (delay > 7) / count(*) AS late_share
FROM (
    SELECT *, (received_at::DATE - report_date)::INT AS delay FROM reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at) = 1
)
WHERE province_id IS NOT NULL AND report_date IS NOT NULL
GROUP BY province_id, month
