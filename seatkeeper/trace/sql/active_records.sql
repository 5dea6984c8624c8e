-- uses: typed_records
SELECT src_order, sal_run, rbd, fecha_retiro FROM typed_records WHERE active
