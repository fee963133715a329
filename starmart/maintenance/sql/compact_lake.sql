-- This holds for months of up to 750,000 rows, which fit one merged file.
SELECT strftime(received_at, '%Y-%m') AS arrival_month,
       arrival_month < max(arrival_month) OVER () AS compacted,
       count(DISTINCT received_at::DATE) AS files_before,
       if(arrival_month < max(arrival_month) OVER (), 1, files_before) AS files_after,
       count(*) FILTER (case_id = 1) AS row_count, count(DISTINCT report_id) AS reports,
       sum(n)::BIGINT AS total_sum
FROM counts GROUP BY arrival_month
