-- uses: typed_records
SELECT src_order, sal_run, rbd, cod_region, joined, withdrawn, born, age_2019, active, regular, cod_nivel
FROM typed_records
