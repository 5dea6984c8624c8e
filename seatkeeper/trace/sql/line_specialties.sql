-- uses: keyed_lines
SELECT src_order, id_log_cupo, rbd, cod_esp, specialty FROM keyed_lines
