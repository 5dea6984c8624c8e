-- uses: raw_records, raw_headers
WITH records AS (
    SELECT *, [try_cast(regexp_extract(cell, '^ *([+-]?\d+)(\.0)? *$', 1) AS BIGINT) FOR cell IN cells] AS integers
    FROM raw_records JOIN raw_headers USING (file_id)
    WHERE record_no > 0 AND len(lacking) = 0
)
SELECT file_id, sent_at, record_no,
       integers[list_position(names, 'sal_run')] AS sal_run,
       integers[list_position(names, 'rbd')] AS rbd,
       cells[list_position(names, 'fecha_incorporacion')] AS fecha_incorporacion,
       cells[list_position(names, 'fecha_retiro')] AS fecha_retiro,
       integers[list_position(names, 'cod_ens')] AS cod_ens,
       integers[list_position(names, 'cod_gra')] AS cod_gra,
       cells[list_position(names, 'sal_fec_nac')] AS sal_fec_nac
FROM records
