WITH cells AS (
    SELECT cod_region, rbd, unnest(['fecha_incorporacion', 'fecha_retiro', 'sal_fec_nac']) AS column_name,
           unnest([fecha_incorporacion, fecha_retiro, sal_fec_nac]) AS text
    FROM enrollments
)
SELECT cod_region, column_name,
       CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') THEN 'other_format'
            WHEN text LIKE '0000%' OR try_strptime(text, '%Y-%m-%d') IS NULL THEN 'impossible'
            WHEN try_strptime(text, '%Y-%m-%d') NOT BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN 'out_of_range'
            WHEN length(text) < 10 THEN 'unpadded'
            ELSE 'standard' END AS form,
       count(*) AS n_records, count(DISTINCT rbd) AS n_schools
FROM cells GROUP BY ALL
