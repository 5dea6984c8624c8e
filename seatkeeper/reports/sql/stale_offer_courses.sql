-- uses: winning_lines, assessed_lines
SELECT rbd, cod_nivel, cod_curso, total_cupos, id_log_cupo, newest_id,
       CASE WHEN EXISTS (FROM assessed_lines l WHERE l.rbd = w.rbd AND l.id_log_cupo = newest_id
                                                 AND l.cod_nivel = w.cod_nivel AND l.cod_curso = w.cod_curso)
            THEN 'no_seats' ELSE 'omitted' END AS reason
FROM winning_lines w
JOIN (SELECT rbd, max(id_log_cupo) AS newest_id FROM assessed_lines WHERE published GROUP BY rbd) USING (rbd)
WHERE id_log_cupo < newest_id
