-- uses: valid_lines, typed_log
WITH visible AS (
    SELECT DISTINCT as_of, id_log_cupo
    FROM (SELECT last_day(make_date(2018, month, 1)) AS as_of FROM range(6, 11) AS months(month))
    JOIN typed_log ON published AND updated_at::DATE <= as_of
), offers AS (
    SELECT * FROM valid_lines JOIN visible USING (id_log_cupo)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, rbd, cod_nivel, cod_curso ORDER BY id_log_cupo DESC, src_order DESC) = 1
)
SELECT as_of, cod_nivel, count(DISTINCT rbd) AS n_schools, count(*) AS n_courses, sum(total_cupos)::BIGINT AS seats
FROM offers GROUP BY as_of, cod_nivel
