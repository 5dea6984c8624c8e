-- uses: raw_records
SELECT file_id,
       [lower(regexp_replace(field, '^[\s\v\x1c-\x1f\x85\xa0]+|[\s\v\x1c-\x1f\x85\xa0]+$', '', 'g'))
        FOR field IN fields] AS names,
       [name FOR name IN ['cod_ens', 'cod_gra', 'fecha_incorporacion', 'fecha_retiro', 'rbd', 'sal_fec_nac', 'sal_run']
        IF NOT list_contains(names, name)] AS lacking
FROM raw_records WHERE record_no = 0
