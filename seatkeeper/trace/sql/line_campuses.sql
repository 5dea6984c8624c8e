-- uses: keyed_lines
SELECT src_order, id_log_cupo, rbd, id_sede_anexo, n_correlativo, cod_sede FROM keyed_lines
