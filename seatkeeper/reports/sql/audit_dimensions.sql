-- uses: course_offer, candidates, winners
SELECT 'Oferta 2019 Final' AS step, count(*) AS n_rows, 4 AS n_cols FROM course_offer
UNION ALL SELECT 'Ingesta Matrícula Bruta', count(*), 7 FROM enrollments
UNION ALL SELECT 'Matrícula Post-Filtros y Continuidad', count(*), 11 FROM candidates
UNION ALL SELECT 'Nómina Final Preinscripción', count(*), 3 FROM winners
