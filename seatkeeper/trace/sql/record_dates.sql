-- uses: typed_records
SELECT src_order, sal_run, rbd, fecha_incorporacion, fecha_retiro, sal_fec_nac, joined, withdrawn, born
FROM typed_records
