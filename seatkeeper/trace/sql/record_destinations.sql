-- uses: destinations
SELECT rbd, cod_nivel, rbd_2019, count(DISTINCT src_order) AS n_records FROM destinations GROUP BY ALL
