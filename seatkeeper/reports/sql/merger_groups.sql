WITH RECURSIVE ties AS (
    SELECT unnest([rbd, rbd_principal]) AS a, unnest([rbd_principal, rbd]) AS b FROM mergers WHERE rbd <> rbd_principal
), tied AS (
    SELECT a, b FROM ties UNION SELECT tied.a, ties.b FROM tied JOIN ties ON ties.a = tied.b
), members AS (
    SELECT a AS rbd, min(b) AS group_rbd FROM tied GROUP BY a
), sizes AS (
    SELECT group_rbd, count(DISTINCT rbd) AS n_schools, count(DISTINCT sal_run) AS n_students
    FROM members LEFT JOIN enrollments USING (rbd) GROUP BY group_rbd
)
SELECT rbd, group_rbd, n_schools, n_students FROM members JOIN sizes USING (group_rbd)
