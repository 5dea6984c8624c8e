-- uses: typed_log
SELECT rbd, id_log_cupo, updated_at, src_order, count(*) OVER (PARTITION BY rbd, id_log_cupo) AS n_published
FROM typed_log WHERE published
QUALIFY row_number() OVER (PARTITION BY rbd, id_log_cupo ORDER BY updated_at DESC NULLS FIRST, src_order DESC) = 1
