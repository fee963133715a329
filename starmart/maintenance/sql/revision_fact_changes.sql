WITH old AS (
    SELECT district_id, month, case_id, coalesce(sum(n), 0)::BIGINT AS old_total
    FROM (
        FROM latest_reports UNPIVOT INCLUDE NULLS (
            n FOR status IN (COLUMNS('^(suspect|closecontact|probable|confirmation)_'))
        )
    ) JOIN cases USING (status)
    GROUP BY ALL
),
new AS (
    SELECT kode_kab AS district_id, left(tanggal, 7) AS month, case_id,
           coalesce(sum(n), 0)::BIGINT AS new_total
    FROM (
        FROM revised_reports UNPIVOT INCLUDE NULLS (
            n FOR status IN (COLUMNS('^(suspect|closecontact|probable|confirmation)_'))
        )
    ) JOIN cases USING (status)
    GROUP BY ALL
)
SELECT district_id, month, case_id,
       CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_total, new_total, coalesce(new_total, 0) - coalesce(old_total, 0) AS delta
FROM old FULL JOIN new USING (district_id, month, case_id)
WHERE district_id IS NOT NULL AND month IS NOT NULL AND old_total IS DISTINCT FROM new_total
