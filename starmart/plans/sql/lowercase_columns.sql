SELECT file_id, record_no,
       field['tanggal'] AS tanggal,
       field['kode_prov'] AS kode_prov,
       field['nama_prov'] AS nama_prov,
       field['kode_kab'] AS kode_kab,
       field['nama_kab'] AS nama_kab,
       field['suspect_diisolasi'] AS suspect_diisolasi,
       field['suspect_discarded'] AS suspect_discarded,
       field['closecontact_dikarantina'] AS closecontact_dikarantina,
       field['closecontact_discarded'] AS closecontact_discarded,
       field['probable_diisolasi'] AS probable_diisolasi,
       field['probable_discarded'] AS probable_discarded,
       field['confirmation_sembuh'] AS confirmation_sembuh,
       field['confirmation_meninggal'] AS confirmation_meninggal,
       field['suspect_meninggal'] AS suspect_meninggal,
       field['closecontact_meninggal'] AS closecontact_meninggal,
       field['probable_meninggal'] AS probable_meninggal
FROM records
