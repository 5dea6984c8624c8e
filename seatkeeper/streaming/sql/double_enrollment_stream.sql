-- uses: typed_records
SELECT sal_run, count(DISTINCT rbd) AS n_schools, min(rbd) AS lowest_rbd, max(rbd) AS highest_rbd
FROM typed_records WHERE active AND sal_run IS NOT NULL GROUP BY sal_run HAVING n_schools > 1
