SELECT row_number() OVER (ORDER BY tanggal, district_id) AS id, tanggal AS date, district_id
FROM reports GROUP BY tanggal, district_id
