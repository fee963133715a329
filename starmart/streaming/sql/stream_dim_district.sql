SELECT district_id, province_id, nama_kab AS district_name, min(received_at) AS first_received,
       max(received_at) AS last_received, count(*) AS row_count
FROM reports GROUP BY ALL
