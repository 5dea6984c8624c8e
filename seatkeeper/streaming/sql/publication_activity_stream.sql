-- uses: typed_log
SELECT updated_at::DATE AS event_day, count(*) AS n_events, count(*) FILTER (published) AS n_published,
       count(DISTINCT rbd) FILTER (published) AS n_schools
FROM (SELECT DISTINCT * EXCLUDE (src_order) FROM typed_log)
GROUP BY event_day
