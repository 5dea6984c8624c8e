-- uses: course_offer
WITH computed AS (SELECT rbd, cod_nivel, count(*) AS n, sum(total_cupos) AS total FROM course_offer GROUP BY ALL),
supplied AS (
    SELECT rbd, cod_nivel, count(*) AS n FROM supplied_offer
    WHERE rbd IS NOT NULL AND cod_nivel IS NOT NULL GROUP BY ALL
)
SELECT rbd, cod_nivel,
       CASE WHEN s.n IS NULL THEN 'computed_only' WHEN c.n IS NULL THEN 'supplied_only' ELSE 'both' END AS status,
       coalesce(c.n, 0) AS n_computed, coalesce(total, 0)::BIGINT AS seats, coalesce(s.n, 0) AS n_supplied
FROM computed c FULL JOIN supplied s USING (rbd, cod_nivel)
