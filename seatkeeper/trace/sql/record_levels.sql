SELECT src_order, sal_run, rbd, cod_ens, cod_gra, cod_nivel FROM enrollments JOIN level_codes USING (cod_ens, cod_gra)
