-- uses: candidates
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sal_run) AS n_candidates FROM candidates)
SELECT a.sal_run, a.n_candidates, a.rbd_2019, a.cod_nivel_2019,
       b.rbd_2019 AS runner_up_rbd, b.cod_nivel_2019 AS runner_up_nivel,
       CASE WHEN a.joined IS DISTINCT FROM b.joined THEN 'join_date'
            WHEN a.rbd_2019 <> b.rbd_2019 THEN 'school'
            WHEN a.src_order <> b.src_order THEN 'file_order'
            ELSE 'repeat' END AS decided_by
FROM counted a JOIN counted b ON a.sal_run IS NOT DISTINCT FROM b.sal_run
WHERE a.choice = 1 AND b.choice = 2
