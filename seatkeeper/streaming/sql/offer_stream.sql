-- uses: winning_lines
SELECT rbd, cod_nivel, cod_curso, total_cupos, id_log_cupo FROM winning_lines
