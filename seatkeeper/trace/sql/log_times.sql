-- uses: typed_log
SELECT src_order, id_log_cupo, rbd, fecha_ultima_actualizacion, updated_at FROM typed_log
