-- uses: loaded_records
WITH corrections AS (
    SELECT sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac
    FROM loaded_records WHERE sal_run IS NOT NULL AND rbd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sal_run, rbd ORDER BY sent_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT src_order, c.*, CASE WHEN src_order IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM corrections c LEFT JOIN enrollments USING (sal_run, rbd)
UNION ALL
SELECT src_order, sal_run, rbd, fecha_incorporacion, fecha_retiro, cod_ens, cod_gra, sal_fec_nac, 'kept'
FROM enrollments ANTI JOIN corrections USING (sal_run, rbd)
