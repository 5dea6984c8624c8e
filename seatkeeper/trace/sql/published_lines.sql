SELECT * FROM course_lines WHERE id_log_cupo IN (SELECT id_log_cupo FROM declaration_log WHERE cargado_vitrina = 1)
