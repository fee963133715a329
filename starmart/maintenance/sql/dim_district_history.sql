WITH states AS (
    SELECT district_id, report_date, province_id, nama_kab AS district_name
    FROM dated_reports
    WHERE district_id IS NOT NULL AND province_id IS NOT NULL AND nama_kab IS NOT NULL
    GROUP BY district_id, report_date, province_id, nama_kab
    QUALIFY row_number() OVER (
        PARTITION BY district_id, report_date ORDER BY count(*) DESC, province_id, nama_kab
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [province_id, district_name] IS DISTINCT FROM
        lag([province_id, district_name]) OVER (PARTITION BY district_id ORDER BY report_date)
)
SELECT district_id, (row_number() OVER timeline)::INT AS version, province_id, district_name,
       report_date AS valid_from, lead(report_date) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY district_id ORDER BY report_date)
