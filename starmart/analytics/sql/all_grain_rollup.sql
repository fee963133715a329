SELECT area_level, area_id, time_grain, period, case_id, sum(n)::BIGINT AS total
FROM (
    SELECT *, unnest(['country', 'province', 'district']) AS area_level,
           unnest(['all', province_id, district_id]) AS area_id
    FROM (
        SELECT *, unnest(['day', 'month', 'year', 'all']) AS time_grain,
               unnest([tanggal, month, year, 'all']) AS period
        FROM counts WHERE tanggal IS NOT NULL
    )
)
WHERE area_id IS NOT NULL
GROUP BY ALL
