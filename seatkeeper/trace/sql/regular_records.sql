-- uses: typed_records
SELECT src_order, sal_run, rbd, cod_ens FROM typed_records WHERE regular
