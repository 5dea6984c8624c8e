SELECT *,
       coalesce(cargado_vitrina = 1, false) AS published,
       CASE WHEN regexp_full_match(fecha_ultima_actualizacion, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND left(fecha_ultima_actualizacion, 4) BETWEEN '1678' AND '2261'
            THEN try_strptime(fecha_ultima_actualizacion, '%Y-%m-%d %H:%M:%S') END AS updated_at
FROM declaration_log
