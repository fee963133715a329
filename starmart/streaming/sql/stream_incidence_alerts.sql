SELECT district_id, window_end, sum(day_cases)::BIGINT AS cases,
       sum(day_cases)::DOUBLE * 100000 / population AS per_100k
FROM (
    SELECT district_id, cases AS day_cases, report_date + unnest(range(7))::INT AS window_end
    FROM district_days
) JOIN districts USING (district_id)
GROUP BY district_id, window_end, population
HAVING sum(day_cases) * 100000 >= population::HUGEINT * 200
