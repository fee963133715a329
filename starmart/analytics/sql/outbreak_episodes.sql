WITH high AS (
    SELECT district_id, week_start, sum(new_cases)::BIGINT AS week_cases,
           lag(week_start) OVER (PARTITION BY district_id ORDER BY week_start)
               IS DISTINCT FROM week_start - 7 AS starts_run
    FROM dated_reports JOIN districts USING (district_id)
    GROUP BY district_id, week_start, population
    HAVING sum(new_cases) * 100000 >= population::HUGEINT * 100
)
SELECT district_id, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INT AS weeks, sum(week_cases)::BIGINT AS cases,
       first(week_start ORDER BY week_cases DESC, week_start) AS peak_week,
       max(week_cases) AS peak_cases
FROM (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY district_id ORDER BY week_start) AS run
    FROM high
)
GROUP BY district_id, run
HAVING weeks >= 2
