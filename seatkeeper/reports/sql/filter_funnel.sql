-- uses: typed_records, candidates, winners
SELECT 1 AS stage, '1. Matrícula Bruta 2018' AS label, count(*) AS n_records FROM enrollments
UNION ALL SELECT 2, '2. Estudiantes Activos (Regulares)', count(*) FROM typed_records WHERE active AND regular
UNION ALL SELECT 3, '3. Con Nivel, Edad y Oferta Validada', count(*) FROM candidates
UNION ALL SELECT 4, '4. Continuidad Asegurada Final', count(*) FROM winners
