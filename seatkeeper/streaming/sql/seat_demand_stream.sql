-- uses: winners
SELECT rbd_2019, cod_nivel_2019, count(*) AS n_students FROM winners GROUP BY ALL
