SELECT link, value, count(*) AS n_rows
FROM (
    SELECT 'line_declaration' AS link, id_log_cupo::VARCHAR AS value
    FROM course_lines ANTI JOIN declaration_log USING (id_log_cupo)
    UNION ALL SELECT 'line_annex', id_sede_anexo FROM course_lines ANTI JOIN annexes ON id_anexo = id_sede_anexo
    UNION ALL SELECT 'line_school', rbd FROM course_lines ANTI JOIN schools USING (rbd)
    UNION ALL SELECT 'enrollment_school', rbd FROM enrollments ANTI JOIN schools USING (rbd)
    UNION ALL SELECT 'offer_school', rbd FROM supplied_offer ANTI JOIN schools USING (rbd)
    UNION ALL SELECT 'merger_principal', rbd_principal FROM mergers ANTI JOIN schools s ON s.rbd = rbd_principal
    UNION ALL SELECT 'enrollment_grade', cod_ens || '/' || cod_gra
    FROM enrollments ANTI JOIN level_codes USING (cod_ens, cod_gra)
)
WHERE value IS NOT NULL GROUP BY link, value
