-- uses: typed_records
SELECT src_order, sal_run, rbd, cod_nivel FROM typed_records WHERE eligible
