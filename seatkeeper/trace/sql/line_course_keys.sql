-- uses: keyed_lines
SELECT src_order, id_log_cupo, rbd, cod_gra, cod_ens, specialty, cod_sede, cod_genero, cod_jor FROM keyed_lines
