SELECT district_id, report_date + 1 AS gap_start, coalesce(next_date - 1, latest) AS gap_end,
       (gap_end - report_date)::INT AS silent_days, next_date IS NULL AS still_open
FROM (
    SELECT *, lead(report_date) OVER (PARTITION BY district_id ORDER BY report_date) AS next_date,
           max(report_date) OVER () AS latest
    FROM district_days
)
WHERE silent_days >= 7
