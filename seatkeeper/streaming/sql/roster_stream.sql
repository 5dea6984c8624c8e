-- uses: winners
SELECT sal_run, rbd_2019, cod_nivel_2019, src_order FROM winners
