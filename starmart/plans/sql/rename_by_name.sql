SELECT tanggal AS date, province_id, nama_prov AS province_name,
       district_id, nama_kab AS district_name,
       COLUMNS('^(suspect|closecontact|probable|confirmation)_')
FROM reports
