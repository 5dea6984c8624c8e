-- uses: typed_records
SELECT src_order, sal_run, rbd, born, age_2019 FROM typed_records
