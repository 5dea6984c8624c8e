-- uses: valid_lines
WITH revisions AS (
    SELECT rbd, cod_nivel, cod_curso, id_log_cupo, arg_max(total_cupos, src_order) AS total_cupos
    FROM valid_lines GROUP BY ALL
)
SELECT rbd, cod_nivel, cod_curso, id_log_cupo, row_number() OVER course AS revision, total_cupos,
       total_cupos - lag(total_cupos) OVER course AS seat_change, lead(id_log_cupo) OVER course IS NULL AS is_current
FROM revisions
WINDOW course AS (PARTITION BY rbd, cod_nivel, cod_curso ORDER BY id_log_cupo)
