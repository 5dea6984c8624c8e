-- uses: winning_lines
SELECT rbd, cod_nivel, cod_curso, total_cupos FROM winning_lines
