SELECT id_anexo AS id_sede_anexo, n_correlativo FROM annexes
