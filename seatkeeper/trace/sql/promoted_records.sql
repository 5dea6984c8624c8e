-- uses: typed_records
SELECT src_order, sal_run, rbd, cod_nivel, cod_nivel_2019 FROM typed_records
