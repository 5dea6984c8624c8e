-- uses: typed_log, latest_versions
WITH reread AS (
    SELECT rbd, id_log_cupo, src_order, updated_at,
           CASE WHEN regexp_full_match(fecha_ultima_actualizacion, '\d\d/\d\d/\d{4} ([01]\d|2[0-3])(:[0-5]\d){1,2}')
                 AND substr(fecha_ultima_actualizacion, 7, 4) BETWEEN '1678' AND '2261'
                THEN try_strptime(fecha_ultima_actualizacion, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) END AS day_first
    FROM typed_log WHERE published
), repaired AS (
    SELECT rbd, id_log_cupo, src_order, coalesce(updated_at, day_first) AS repaired_at,
           count(day_first) OVER (PARTITION BY rbd, id_log_cupo) AS n_repaired
    FROM reread
    QUALIFY row_number() OVER (PARTITION BY rbd, id_log_cupo ORDER BY repaired_at DESC NULLS FIRST, src_order DESC) = 1
)
SELECT r.rbd, r.id_log_cupo, s.src_order AS strict_src_order, r.src_order AS repaired_src_order, repaired_at, n_repaired
FROM repaired r
JOIN latest_versions s ON r.rbd IS NOT DISTINCT FROM s.rbd AND r.id_log_cupo IS NOT DISTINCT FROM s.id_log_cupo
WHERE r.src_order <> s.src_order OR repaired_at IS DISTINCT FROM s.updated_at
