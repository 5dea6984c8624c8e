-- uses: readable_numbers
SELECT l.*, n_correlativo, seats.number AS seats,
       coalesce(n_correlativo, 1) AS cod_sede, tipo_alumnado AS cod_genero, tipo_jornada AS cod_jor,
       CASE WHEN code.number NOT IN (99, 999, 9999, 99999) THEN trunc(code.number)::BIGINT ELSE 0 END AS specialty
FROM course_lines l
LEFT JOIN annexes ON id_anexo = id_sede_anexo
LEFT JOIN readable_numbers seats ON seats.text = total_cupos
LEFT JOIN readable_numbers code ON code.text = cod_esp
