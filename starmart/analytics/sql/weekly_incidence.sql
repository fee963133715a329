WITH used AS (SELECT * FROM dated_reports SEMI JOIN district_register USING (kode_kab)),
grid AS (
    SELECT kode_kab AS district_id, population, unnest((
               SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM used
           ))::DATE AS week_start
    FROM district_register
)
SELECT district_id, week_start, count(report_id) AS row_count,
       coalesce(sum(new_cases), 0)::BIGINT AS cases,
       CASE WHEN population > 0 THEN cases::DOUBLE * 100000 / population END AS per_100k
FROM grid LEFT JOIN used USING (district_id, week_start)
GROUP BY district_id, week_start, population
