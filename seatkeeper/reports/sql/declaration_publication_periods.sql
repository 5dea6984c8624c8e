-- uses: typed_log
WITH versions AS (
    SELECT *, count(*) FILTER (NOT published) OVER earlier AS n_withdrawals
    FROM typed_log WHERE id_log_cupo IS NOT NULL AND updated_at IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY id_log_cupo ORDER BY updated_at, src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id_log_cupo, row_number() OVER (PARTITION BY id_log_cupo ORDER BY n_withdrawals) AS period_no,
       min(updated_at) AS published_from, max(updated_at) FILTER (NOT published) AS published_until,
       count(*) FILTER (published) AS n_versions
FROM versions GROUP BY id_log_cupo, n_withdrawals HAVING bool_or(published)
