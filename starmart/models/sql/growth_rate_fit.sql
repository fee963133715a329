SELECT district_id, left(report_date::VARCHAR, 7) AS month, count(*)::INT AS days_used,
       exp(regr_intercept(ln(cases), day(report_date) - 1)) AS start_level,
       exp(regr_slope(ln(cases), day(report_date) - 1)) AS daily_factor
FROM district_days WHERE cases > 0
GROUP BY ALL
HAVING days_used >= 5
