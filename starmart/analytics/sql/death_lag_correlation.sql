WITH days AS (
    SELECT province_id, report_date, sum(new_cases) AS cases,
           sum(confirmation_meninggal) AS deaths
    FROM dated_reports WHERE province_id IS NOT NULL GROUP BY ALL
),
span AS (
    SELECT province_id,
           unnest(generate_series(min(report_date) + 6, max(report_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM days GROUP BY province_id
),
smoothed AS (
    SELECT span.province_id, day, coalesce(sum(cases), 0) AS cases,
           coalesce(sum(deaths), 0) AS deaths
    FROM span LEFT JOIN days
      ON days.province_id = span.province_id AND report_date BETWEEN day - 6 AND day
    GROUP BY ALL
),
paired AS (
    SELECT early.province_id, (late.day - early.day)::INT AS lag_days, early.cases, late.deaths
    FROM smoothed AS early JOIN smoothed AS late
      ON early.province_id = late.province_id AND late.day BETWEEN early.day AND early.day + 28
)
SELECT province_id, lag_days, count(cases) AS pairs,
       CASE WHEN count(DISTINCT cases) > 1 AND count(DISTINCT deaths) > 1
            THEN corr(cases, deaths) END AS correlation
FROM (SELECT province_id, unnest(range(29))::INT AS lag_days FROM days GROUP BY province_id)
LEFT JOIN paired USING (province_id, lag_days)
GROUP BY province_id, lag_days
