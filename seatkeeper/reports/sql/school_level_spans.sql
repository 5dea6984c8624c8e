WITH levels AS (
    SELECT *, cod_nivel - dense_rank() OVER (PARTITION BY rbd ORDER BY cod_nivel) AS run
    FROM supplied_offer WHERE rbd IS NOT NULL AND cod_nivel IS NOT NULL
)
SELECT rbd, min(cod_nivel) AS first_level, max(cod_nivel) AS last_level, count(*) AS n_courses,
       lead(min(cod_nivel)) OVER (PARTITION BY rbd ORDER BY run) AS next_level
FROM levels GROUP BY rbd, run
