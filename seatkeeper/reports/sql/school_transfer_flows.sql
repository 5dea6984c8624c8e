-- uses: typed_records
WITH steps AS (
    SELECT sal_run, lag(rbd) OVER timeline AS from_rbd, rbd AS to_rbd, lag(active) OVER timeline AS left_open
    FROM typed_records WHERE sal_run IS NOT NULL AND joined IS NOT NULL
    WINDOW timeline AS (PARTITION BY sal_run ORDER BY joined, src_order)
)
SELECT from_rbd, to_rbd, count(*) AS n_moves, count(DISTINCT sal_run) AS n_students,
       count(*) FILTER (left_open) AS n_left_open
FROM steps WHERE from_rbd <> to_rbd GROUP BY from_rbd, to_rbd
