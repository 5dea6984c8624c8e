SELECT sal_run, count(*) AS n_records, count(*) - 1 AS n_surplus FROM enrollments GROUP BY sal_run HAVING count(*) > 1
