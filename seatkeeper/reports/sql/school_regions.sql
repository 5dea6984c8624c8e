SELECT rbd, cod_region FROM enrollments WHERE cod_region IS NOT NULL GROUP BY rbd, cod_region
QUALIFY row_number() OVER (PARTITION BY rbd ORDER BY count(*) DESC, cod_region) = 1
