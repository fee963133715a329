WITH placed AS (SELECT * FROM latest_reports SEMI JOIN district_register USING (kode_kab)),
unplaced AS (
    SELECT r.*, register.kode_kab AS trimmed
    FROM (FROM latest_reports ANTI JOIN district_register USING (kode_kab)) r
    LEFT JOIN district_register register ON register.kode_kab = trim(r.kode_kab, ' ')
)
SELECT u.report_id, u.kode_kab,
       CASE WHEN trimmed IS NOT NULL THEN 'trimmed'
            WHEN p.report_id IS NOT NULL THEN 'clinic' ELSE 'none' END AS basis,
       coalesce(trimmed, p.kode_kab) AS district_id, p.report_id AS donor_report_id
FROM unplaced u LEFT JOIN placed p ON p.clinic_id = if(trimmed IS NULL, u.clinic_id, NULL)
QUALIFY row_number() OVER (
    PARTITION BY u.report_id
    ORDER BY abs(epoch_us(u.received_at) - epoch_us(p.received_at)), p.report_id
) = 1
