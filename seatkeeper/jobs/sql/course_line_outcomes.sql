-- uses: assessed_lines, winning_lines
SELECT l.src_order, l.id_log_cupo, l.rbd,
       CASE WHEN NOT published THEN 'unpublished'
            WHEN NOT has_seats THEN 'no_seats'
            WHEN l.cod_curso IS NULL THEN 'no_course'
            WHEN NOT listed THEN 'school_not_listed'
            WHEN l.src_order <> w.src_order THEN 'superseded'
            ELSE 'offered' END AS outcome,
       CASE WHEN outcome IN ('superseded', 'offered') THEN w.src_order END AS winner_src_order
FROM assessed_lines l LEFT JOIN winning_lines w USING (rbd, cod_nivel, cod_curso)
