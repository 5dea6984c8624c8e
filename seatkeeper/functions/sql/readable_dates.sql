SELECT DISTINCT text, try_strptime(text, '%Y-%m-%d')::DATE AS day
FROM (SELECT unnest([fecha_incorporacion, fecha_retiro, sal_fec_nac]) AS text FROM enrollments)
WHERE regexp_full_match(text, '\d{4}-\d{1,2}-\d{1,2}') AND day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
