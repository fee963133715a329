SELECT *, median(cases::DOUBLE) OVER recent AS baseline,
       (count(*) OVER recent)::INT AS baseline_days
FROM district_days
WINDOW recent AS (
    PARTITION BY district_id ORDER BY report_date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND cases > 10 * greatest(baseline, 1)
