SELECT src_order, sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac FROM enrollments
