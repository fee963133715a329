SELECT *, CASE WHEN closed > 0 THEN deaths / closed END AS ratio,
       CASE WHEN sum(closed) OVER nation > 0
            THEN sum(deaths) OVER nation / sum(closed) OVER nation END AS national_ratio
FROM (
    SELECT district_id, year, status_name,
           sum(if(status_detail = 'meninggal', n, 0))::BIGINT AS deaths,
           sum(if(status_detail IN ('meninggal', 'discarded', 'sembuh'), n, 0))::BIGINT AS closed
    FROM counts WHERE year IS NOT NULL GROUP BY ALL
)
WINDOW nation AS (PARTITION BY year, status_name)
QUALIFY district_id IS NOT NULL
