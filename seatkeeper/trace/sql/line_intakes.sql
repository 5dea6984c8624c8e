SELECT src_order, id_log_cupo, rbd, tipo_alumnado AS cod_genero, tipo_jornada AS cod_jor FROM course_lines
