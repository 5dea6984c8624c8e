-- uses: assessed_lines
SELECT rbd, cod_nivel, cod_curso, trunc(seats)::BIGINT AS total_cupos, id_log_cupo, src_order
FROM assessed_lines
WHERE published AND has_seats AND cod_curso IS NOT NULL AND listed
