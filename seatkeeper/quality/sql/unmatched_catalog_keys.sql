-- uses: assessed_lines
SELECT cod_gra, cod_ens, specialty AS cod_esp, cod_sede, cod_genero, cod_jor,
       count(*) AS n_lines, count(DISTINCT rbd) AS n_schools, min(src_order) AS first_src_order
FROM assessed_lines WHERE published AND has_seats AND listed AND cod_curso IS NULL GROUP BY ALL
