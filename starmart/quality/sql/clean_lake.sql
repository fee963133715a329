WITH trimmed AS (
    SELECT report_id, trim(tanggal, ' ') AS text,
           nullif(trim(kode_prov, ' '), '') AS province_id,
           nullif(trim(kode_kab, ' '), '') AS district_id,
           CASE WHEN regexp_full_match(text, '(?s)\d{4}-\d\d?-\d\d?( .*)?')
                THEN try_strptime(split_part(text, ' ', 1), '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}')
                THEN try_strptime(text, '%d/%m/%Y') END AS parsed,
           CASE WHEN year(parsed) > 0 THEN parsed::DATE END AS repaired,
           COLUMNS('^(suspect|closecontact|probable|confirmation)_')
    FROM latest_reports
)
SELECT report_id,
       CASE WHEN repaired IS NULL THEN 'bad_date'
            WHEN province_id IS NULL AND district_id IS NULL THEN 'no_area'
            ELSE 'ok' END AS verdict,
       repaired AS report_date, province_id, district_id,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_')
FROM trimmed
