-- uses: latest_versions
SELECT rbd, id_log_cupo, updated_at, src_order FROM latest_versions
