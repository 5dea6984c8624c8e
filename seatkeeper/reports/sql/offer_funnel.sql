-- uses: assessed_lines, winning_lines
WITH passed AS (
    SELECT l.rbd, l.id_log_cupo,
           CASE WHEN NOT published THEN 1 WHEN NOT has_seats THEN 2 WHEN l.cod_curso IS NULL THEN 3
                WHEN NOT listed THEN 4 WHEN w.rbd IS NULL THEN 5 ELSE 6 END AS reached
    FROM assessed_lines l LEFT JOIN winning_lines w USING (src_order)
)
SELECT stage, label, count(reached) AS n_lines,
       count(DISTINCT id_log_cupo) AS n_declarations, count(DISTINCT rbd) AS n_schools
FROM (VALUES (1, 'raw'), (2, 'published'), (3, 'with_seats'), (4, 'in_catalog'), (5, 'school_listed'), (6, 'offered')
     ) AS stages(stage, label)
LEFT JOIN passed ON reached >= stage
GROUP BY stage, label
