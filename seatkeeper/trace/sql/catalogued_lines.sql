-- uses: assessed_lines
SELECT src_order, id_log_cupo, rbd, cod_gra, cod_ens, specialty, cod_sede, cod_genero, cod_jor, cod_curso, cod_nivel
FROM assessed_lines WHERE cod_curso IS NOT NULL
