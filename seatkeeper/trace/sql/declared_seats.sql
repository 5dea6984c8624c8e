-- uses: keyed_lines
SELECT src_order, id_log_cupo, rbd, total_cupos, seats FROM keyed_lines
