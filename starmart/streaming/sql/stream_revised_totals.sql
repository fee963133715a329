SELECT kode_prov AS province_id, left(tanggal, 7) AS month, case_id,
       coalesce(sum(n), 0)::BIGINT AS total, count(*) AS reports
FROM (
    FROM revised_reports UNPIVOT INCLUDE NULLS (
        n FOR status IN (COLUMNS('^(suspect|closecontact|probable|confirmation)_'))
    )
) JOIN cases USING (status)
WHERE kode_prov IS NOT NULL AND tanggal IS NOT NULL
GROUP BY ALL
