SELECT field['tanggal'] AS tanggal,
       field['kode_prov'] AS kode_prov,
       field['nama_prov'] AS nama_prov,
       field['kode_kab'] AS kode_kab,
       field['nama_kab'] AS nama_kab,
       try_cast(field['suspect_diisolasi'] AS BIGINT) AS suspect_diisolasi,
       try_cast(field['suspect_discarded'] AS BIGINT) AS suspect_discarded,
       try_cast(field['closecontact_dikarantina'] AS BIGINT) AS closecontact_dikarantina,
       try_cast(field['closecontact_discarded'] AS BIGINT) AS closecontact_discarded,
       try_cast(field['probable_diisolasi'] AS BIGINT) AS probable_diisolasi,
       try_cast(field['probable_discarded'] AS BIGINT) AS probable_discarded,
       try_cast(field['confirmation_sembuh'] AS BIGINT) AS confirmation_sembuh,
       try_cast(field['confirmation_meninggal'] AS BIGINT) AS confirmation_meninggal,
       try_cast(field['suspect_meninggal'] AS BIGINT) AS suspect_meninggal,
       try_cast(field['closecontact_meninggal'] AS BIGINT) AS closecontact_meninggal,
       try_cast(field['probable_meninggal'] AS BIGINT) AS probable_meninggal,
       field['note'] AS note
FROM records WHERE NOT is_bad
