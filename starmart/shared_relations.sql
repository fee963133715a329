-- Relations that the cross-check statements share. They favour plainness over speed.
WITH
cases AS (
    SELECT (row_number() OVER (ORDER BY status))::INT AS case_id, status,
           split_part(status, '_', 1) AS status_name, split_part(status, '_', 2) AS status_detail
    FROM unnest([
        'suspect_diisolasi', 'suspect_discarded', 'closecontact_dikarantina',
        'closecontact_discarded', 'probable_diisolasi', 'probable_discarded',
        'confirmation_sembuh', 'confirmation_meninggal', 'suspect_meninggal',
        'closecontact_meninggal', 'probable_meninggal'
    ]) AS measures(status)
),
-- The lake with its periods, and with report_date wherever tanggal is exactly a real date.
reports AS (
    SELECT *, kode_prov AS province_id, kode_kab AS district_id,
           left(tanggal, 7) AS month, left(tanggal, 4) AS year,
           CASE WHEN length(tanggal) = 10 AND try_cast(tanggal AS DATE)::VARCHAR = tanggal
                THEN try_cast(tanggal AS DATE) END AS report_date,
           date_trunc('week', report_date)::DATE AS week_start,
           coalesce(suspect_diisolasi, 0) AS new_cases
    FROM case_reports
),
dated_reports AS (SELECT * FROM reports WHERE report_date IS NOT NULL),
-- One row per lake row and measure; n is the count with null as 0.
counts AS (
    SELECT *, coalesce(raw_count, 0) AS n
    FROM (
        FROM reports UNPIVOT INCLUDE NULLS (
            raw_count FOR status IN (COLUMNS('^(suspect|closecontact|probable|confirmation)_'))
        )
    ) JOIN cases USING (status)
),
district_days AS (
    SELECT district_id, report_date, sum(new_cases)::BIGINT AS cases
    FROM dated_reports WHERE district_id IS NOT NULL GROUP BY ALL
),
latest_reports AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) = 1
),
revised_reports AS (
    SELECT * EXCLUDE (revised_at, withdrawn) FROM (
        SELECT * FROM report_revisions
        QUALIFY row_number() OVER (
            PARTITION BY report_id ORDER BY revised_at DESC, revision_id DESC
        ) = 1
    ) WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT report_id,
           COLUMNS('^(tanggal|kode_|nama_|suspect_|closecontact_|probable_|confirmation_)')
    FROM latest_reports ANTI JOIN report_revisions USING (report_id)
),
-- All six facts, stacked.
facts AS (
    SELECT 'fact_' || area.level || '_' || span.grain AS table_name,
           row_number() OVER (
               PARTITION BY area.level, span.grain ORDER BY span.period, area.code, case_id
           ) AS id,
           area.level AS area_level, area.code AS area_id, case_id, span.period,
           sum(n)::BIGINT AS total
    FROM (
        SELECT *, unnest([
            {level: 'province', code: kode_prov},
            {level: 'district', code: kode_kab}
        ]) AS area
        FROM (
            SELECT *, unnest([
                {grain: 'daily', period: tanggal},
                {grain: 'monthly', period: month},
                {grain: 'yearly', period: year}
            ]) AS span
            FROM counts
        )
    )
    WHERE area.code IS NOT NULL AND span.period IS NOT NULL
    GROUP BY area, span, case_id
),
districts AS (
    SELECT kode_kab AS district_id, population FROM district_register WHERE population > 0
),
neighbours AS (
    SELECT a AS district_id, b AS neighbour_id
    FROM (
        SELECT kode_kab AS a, neighbour_kab AS b FROM district_borders
        UNION SELECT neighbour_kab, kode_kab FROM district_borders
    )
    WHERE a <> b
      AND a IN (SELECT district_id FROM districts) AND b IN (SELECT district_id FROM districts)
),
district_months AS (
    SELECT district_id, month, population, sum(new_cases)::BIGINT AS cases
    FROM dated_reports JOIN districts USING (district_id) GROUP BY ALL
),
hot_districts AS (
    SELECT * FROM district_months WHERE cases::HUGEINT * 100000 >= population::HUGEINT * 400
),
-- Landed files; content is null unless it is a list of objects.
envelopes AS (
    SELECT * EXCLUDE (content),
           CASE WHEN json_type(content) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
                THEN content END AS content
    FROM (
        SELECT *, try_cast(body AS JSON) AS document, document -> '$.data.content' AS content
        FROM report_files
    )
),
raw_records AS (
    SELECT file_id, fetched_at, unnest(json_extract(content, '$[*]')) AS record,
           unnest(range(json_array_length(content)::BIGINT))::INT AS record_no
    FROM envelopes
),
raw_fields AS (
    SELECT file_id, fetched_at, record_no, unnest(json_keys(record)) AS field_name,
           unnest(json_extract_string(record, '$.*')) AS value,
           unnest(json_type(record, '$.*')) AS value_type,
           generate_subscripts(json_keys(record), 1) AS field_no
    FROM raw_records
),
fields AS (
    SELECT * FROM raw_fields
    QUALIFY field_no = max(field_no) OVER (PARTITION BY file_id, record_no, field_name)
),
verdicts AS (
    SELECT file_id, fetched_at, body, clashing_keys,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN content IS NULL THEN 'no_content'
                WHEN clashing_keys IS NOT NULL THEN 'name_clash'
                ELSE 'ok' END AS verdict
    FROM envelopes LEFT JOIN (
        SELECT file_id, string_agg(name, ',' ORDER BY name) AS clashing_keys
        FROM (
            SELECT file_id, lower(field_name) AS name FROM fields
            GROUP BY ALL HAVING count(DISTINCT field_name) > 1
        ) GROUP BY file_id
    ) USING (file_id)
),
-- The records of accepted files, each as a map from lower-case key to text.
records AS (
    SELECT file_id, record_no,
           map_from_entries(
               list((lower(field_name), value)) FILTER (field_name IS NOT NULL)
           ) AS field,
           count(*) FILTER (
               status IS NOT NULL AND value IS NOT NULL AND NOT coalesce(
                   regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                   AND try_cast(value AS DECIMAL(38, 18)) = try_cast(value AS BIGINT), false)
           ) > 0 AS is_bad
    FROM raw_records
    JOIN verdicts USING (file_id)
    LEFT JOIN fields USING (file_id, record_no)
    LEFT JOIN cases ON status = lower(field_name)
    WHERE verdict = 'ok'
    GROUP BY file_id, record_no
),
ingested_counts AS (
    SELECT field['tanggal'] AS tanggal, field['kode_prov'] AS kode_prov,
           field['kode_kab'] AS kode_kab, case_id,
           coalesce(try_cast(field[status] AS BIGINT), 0) AS n
    FROM (
        SELECT field, unnest(
            (SELECT list({status: status, case_id: case_id}) FROM cases), recursive := true
        )
        FROM records WHERE NOT is_bad
    )
)
