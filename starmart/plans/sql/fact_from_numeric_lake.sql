WITH loadable AS (
    SELECT strftime(tanggal, '%Y-%m') AS month, kode_kab,
           COLUMNS('^(suspect|closecontact|probable|confirmation)_')
    FROM (
        SELECT *, list_value(*COLUMNS('^(suspect|closecontact|probable|confirmation)_')) AS measures
        FROM numeric_reports
    )
    WHERE tanggal IS NOT NULL AND kode_kab IS NOT NULL AND list_bool_and([
        x IS NULL OR isnan(x) OR (x = trunc(x) AND try_cast(x AS BIGINT) IS NOT NULL)
        FOR x IN measures
    ])
)
SELECT row_number() OVER (ORDER BY month, kode_kab, case_id) AS id,
       kode_kab::VARCHAR AS district_id, case_id, month,
       coalesce(sum(try_cast(n AS BIGINT)), 0)::BIGINT AS total
FROM (
    FROM loadable UNPIVOT INCLUDE NULLS (n FOR status IN (COLUMNS(* EXCLUDE (month, kode_kab))))
) JOIN cases USING (status)
GROUP BY month, kode_kab, case_id
