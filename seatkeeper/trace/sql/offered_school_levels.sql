SELECT rbd, cod_nivel, count(*) AS n_courses
FROM supplied_offer WHERE rbd IS NOT NULL AND cod_nivel IS NOT NULL GROUP BY ALL
