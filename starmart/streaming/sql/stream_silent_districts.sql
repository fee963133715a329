SELECT district_id, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY district_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT district_id, received_at FROM reports WHERE district_id IS NOT NULL)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > last_heard + INTERVAL 168 HOURS
