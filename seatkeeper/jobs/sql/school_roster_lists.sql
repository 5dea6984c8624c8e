-- uses: winners
SELECT rbd_2019,
       row_number() OVER (PARTITION BY rbd_2019 ORDER BY cod_nivel_2019, sal_run NULLS LAST) AS list_no,
       sal_run, cod_nivel_2019, w.rbd <> rbd_2019 AS via_merger, nombre,
       count(*) OVER (PARTITION BY rbd_2019) AS list_size
FROM winners w LEFT JOIN schools s ON s.rbd = rbd_2019
