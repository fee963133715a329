SELECT *, list_reduce(
           list(entered - exited) OVER (PARTITION BY district_id, status_name ORDER BY report_date),
           lambda stock, change: greatest(stock + change, 0), 0::BIGINT
       ) AS active
FROM (
    SELECT district_id, status_name, report_date,
           sum(if(status_detail IN ('dikarantina', 'diisolasi'), n, 0))::BIGINT AS entered,
           sum(if(status_detail IN ('discarded', 'meninggal'), n, 0))::BIGINT AS exited
    FROM counts
    WHERE district_id IS NOT NULL AND report_date IS NOT NULL AND status_name <> 'confirmation'
    GROUP BY ALL
)
