-- uses: typed_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra,
                                              sal_fec_nac, cod_region, tipo_dependencia, note) AS copy_no
    FROM typed_records
)
SELECT sal_run, count(*) AS n_records, count(*) - 1 AS n_surplus, count(*) FILTER (copy_no > 1) AS n_copies,
       count(DISTINCT rbd) AS n_schools, count(DISTINCT born) AS n_birth_dates
FROM numbered GROUP BY sal_run HAVING count(*) > 1
