SELECT province_id, case_id, tanggal AS date, month, sum(n)::BIGINT AS total,
       if(max(max(received_at)) OVER (PARTITION BY month) >= TIMESTAMP '2022-02-28', 2, 1)
           AS load_no
FROM counts
WHERE province_id IS NOT NULL AND report_date IS NOT NULL
GROUP BY province_id, case_id, tanggal, month
