-- uses: typed_log, course_offer
WITH courses AS (SELECT rbd, count(*) AS n FROM course_offer GROUP BY rbd)
SELECT rbd, nombre, count(DISTINCT id_log_cupo) AS n_declarations,
       count(DISTINCT id_log_cupo) FILTER (published) AS n_published,
       max(updated_at) FILTER (published) AS last_published_at, coalesce(n, 0) AS n_courses,
       CASE WHEN n_courses > 0 THEN 'offering' WHEN n_published > 0 THEN 'no_valid_course'
            WHEN n_declarations > 0 THEN 'unpublished' ELSE 'not_declared' END AS status
FROM schools LEFT JOIN typed_log USING (rbd) LEFT JOIN courses USING (rbd)
GROUP BY rbd, nombre, n
