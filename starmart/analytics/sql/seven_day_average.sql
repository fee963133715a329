WITH calendar AS (
    SELECT district_id,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM district_days GROUP BY district_id
),
curve AS (
    SELECT district_id, report_date,
           sum(if(status = 'suspect_diisolasi', n, 0))::BIGINT AS cases,
           sum(if(status_detail = 'meninggal', n, 0))::BIGINT AS deaths
    FROM calendar LEFT JOIN counts USING (district_id, report_date) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER week = 7 THEN sum(cases) OVER week / 7 END AS cases_avg,
       CASE WHEN count(*) OVER week = 7 THEN sum(deaths) OVER week / 7 END AS deaths_avg
FROM curve
WINDOW week AS (PARTITION BY district_id ORDER BY report_date ROWS 6 PRECEDING)
