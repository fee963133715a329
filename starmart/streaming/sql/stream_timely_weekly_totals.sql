SELECT province_id, week_start,
       count(*) FILTER (is_timely) AS timely_rows,
       sum(if(is_timely, new_cases, 0))::BIGINT AS timely_cases,
       count(*) FILTER (NOT is_timely) AS late_rows,
       sum(if(is_timely, 0, new_cases))::BIGINT AS late_cases
FROM (SELECT *, received_at < week_start + INTERVAL 10 DAYS AS is_timely FROM dated_reports)
WHERE province_id IS NOT NULL
GROUP BY ALL
