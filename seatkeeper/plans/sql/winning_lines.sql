-- uses: valid_lines
SELECT * FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY rbd, cod_nivel, cod_curso ORDER BY id_log_cupo DESC, src_order DESC) = 1
