-- uses: candidates
SELECT src_order, sal_run, rbd, joined, max(rbd_2019) AS rbd_2019, cod_nivel_2019, count(*) AS n_candidates
FROM candidates GROUP BY ALL
