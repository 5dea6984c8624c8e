-- uses: assessed_lines
SELECT src_order, id_log_cupo, rbd, cod_sede, specialty AS cod_esp, cod_genero, cod_jor, seats, cod_curso, cod_nivel
FROM assessed_lines
