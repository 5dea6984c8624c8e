-- uses: winning_lines, typed_log
WITH last_versions AS (
    SELECT id_log_cupo, published, updated_at FROM typed_log WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_log_cupo ORDER BY updated_at DESC, src_order DESC) = 1
)
SELECT rbd, cod_nivel, cod_curso, total_cupos, id_log_cupo, updated_at AS last_saved_at
FROM winning_lines JOIN last_versions USING (id_log_cupo) WHERE NOT published
